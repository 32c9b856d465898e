-- uses: sales
WITH buyers AS (
    SELECT customer_id, min(latest_date - full_date)::INT AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue
    FROM sales
    WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
