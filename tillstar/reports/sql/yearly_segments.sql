-- Revenue and value segment per customer in the last twelve months and in the twelve before.
-- uses: sales
WITH totals AS (
    SELECT full_date >= latest_date - INTERVAL 1 YEAR AS is_current, customer_id, full_name,
        sum(line_total)::DECIMAL(20, 2) AS total_revenue
    FROM sales
    WHERE customer_id IS NOT NULL AND full_date >= latest_date - INTERVAL 1 YEAR - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT *, ['High Value', 'Mid Value', 'Low Value'][
    ntile(3) OVER (PARTITION BY is_current ORDER BY total_revenue DESC NULLS FIRST, customer_id)
] AS segment
FROM totals
