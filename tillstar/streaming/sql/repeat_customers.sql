-- uses: clean_orders
WITH counted AS (
    SELECT customer_id, order_date,
        dense_rank() OVER (PARTITION BY customer_id ORDER BY date_trunc('quarter', order_date))
            AS nth
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND status <> 'cancelled'
)
SELECT customer_id, max(nth)::INT AS active_quarters, min(order_date) AS first_order_date,
    min(order_date) FILTER (nth > 1) AS repeat_since
FROM counted
GROUP BY customer_id
HAVING active_quarters > 1
