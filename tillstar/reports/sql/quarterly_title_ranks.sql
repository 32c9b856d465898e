-- Every title's revenue and rank per region and complete quarter.
-- uses: sales
WITH totals AS (
    SELECT quarter_start, region, product_title, sum(line_total)::DECIMAL(20, 2) AS revenue,
        date_diff('month', quarter_start, date_trunc('quarter', latest_date)) // 3 AS quarters_ago
    FROM sales
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY quarter_start, region ORDER BY revenue DESC NULLS FIRST)::INT
        AS revenue_rank
FROM totals
WHERE quarters_ago > 0
