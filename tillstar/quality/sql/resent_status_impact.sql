-- uses: readings, order_totals
WITH latest AS (
    SELECT k.id AS order_id, lower(st.filled) AS latest_status
    FROM raw_orders o
    JOIN readings k ON k.text = o.order_nr
    LEFT JOIN readings s ON s.text = o.store
    LEFT JOIN readings st ON st.text = o.status
    WHERE customer_name IS NOT NULL AND (s.filled IS NULL OR s.whole IS NOT NULL)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY k.id)
)
SELECT
    status AS kept_status,
    latest_status,
    count(*) AS order_count,
    coalesce(sum(order_total), 0)::DECIMAL(20, 2) AS amount,
    (
        coalesce(sum(order_total) FILTER (latest_status <> 'cancelled'), 0)
        - coalesce(sum(order_total) FILTER (status <> 'cancelled'), 0)
    )::DECIMAL(20, 2) AS revenue_change
FROM order_totals JOIN latest USING (order_id)
WHERE order_date IS NOT NULL AND status IS DISTINCT FROM latest_status
GROUP BY status, latest_status
