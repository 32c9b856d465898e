-- uses: sales
WITH totals AS (
    SELECT customer_type, day_of_week, count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS units, coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue
    FROM sales
    WHERE full_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sign(revenue) * (((abs(revenue) * 200)::BIGINT + order_count) // (2 * order_count)) * 0.01)
    ::DECIMAL(20, 2) AS avg_order_value
FROM totals
