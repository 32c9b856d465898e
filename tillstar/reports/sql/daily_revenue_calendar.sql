-- uses: sales
WITH grid AS (
    SELECT region, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT region FROM dim_store)
),
daily AS (
    SELECT region, full_date, coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue
    FROM grid LEFT JOIN sales USING (region, full_date)
    GROUP BY ALL
)
SELECT
    *,
    (sum(revenue) OVER (PARTITION BY region ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING))
        ::DECIMAL(20, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY region, year(full_date) ORDER BY full_date))
        ::DECIMAL(20, 2) AS revenue_ytd
FROM daily
