-- uses: customer_quarters
WITH runs AS (
    SELECT customer_id, count(*) AS quarters
    FROM (
        SELECT customer_id,
            quarter_no - row_number() OVER (PARTITION BY customer_id ORDER BY quarter_no) AS run
        FROM customer_quarters
    )
    GROUP BY customer_id, run
),
streaks AS (SELECT customer_id, max(quarters) AS longest FROM runs GROUP BY customer_id)
SELECT
    c.customer_id,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT quarter_start)::INT AS active_quarters,
    coalesce(max(longest), 0)::INT AS longest_streak,
    min(full_date) AS first_order_date,
    max(full_date) AS last_order_date,
    min(full_date - c.registration_date)::INT AS days_to_first_order
FROM dim_customer c
LEFT JOIN streaks USING (customer_id)
LEFT JOIN (FROM sales WHERE full_date IS NOT NULL) USING (customer_key)
GROUP BY c.customer_id
