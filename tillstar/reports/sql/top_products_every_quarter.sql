-- uses: quarterly_title_ranks
SELECT this.* EXCLUDE (quarters_ago), prior.revenue_rank AS prior_rank
FROM quarterly_title_ranks this
LEFT JOIN quarterly_title_ranks prior
    ON prior.region = this.region AND prior.product_title = this.product_title
    AND prior.quarters_ago = this.quarters_ago + 1
WHERE this.revenue_rank <= 5
