-- uses: sales
SELECT
    CASE grouping(year, region, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year, region, store_id,
    sum(line_total)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM sales
WHERE full_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY ROLLUP (year, region, store_id)
