-- uses: quarterly_title_ranks
SELECT region, product_title, revenue
FROM quarterly_title_ranks
WHERE quarters_ago = 1 AND revenue_rank <= 5
