-- The first row per order number. `fault` is null on the rows that are kept.
-- uses: readings, judged_customers
WITH buyers AS (
    SELECT name_key, arg_max(customer_id, line_no) AS customer_id
    FROM judged_customers WHERE fault IS NULL GROUP BY name_key
),
typed AS (
    SELECT
        line_no, k.id AS order_id, order_nr, customer_name, b.customer_id, s.whole AS store_id,
        d.day AS order_date, lower(st.filled) AS status, received_at,
        CASE
            WHEN k.id IS NULL THEN ['unreadable', 'order_nr', order_nr]
            WHEN customer_name IS NULL THEN ['missing', 'customer_name', NULL]
            WHEN s.filled IS NOT NULL AND s.whole IS NULL THEN ['unreadable', 'store', store]
        END AS bad_value
    FROM raw_orders o
    JOIN readings k ON k.text = o.order_nr
    LEFT JOIN readings n ON n.text = o.customer_name
    LEFT JOIN readings s ON s.text = o.store
    LEFT JOIN readings d ON d.text = o.order_date
    LEFT JOIN readings st ON st.text = o.status
    LEFT JOIN buyers b ON b.name_key = n.name_key
    WHERE k.filled IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_nr)
)
SELECT *, coalesce(bad_value, CASE
    WHEN line_no > min(line_no) FILTER (bad_value IS NULL) OVER (PARTITION BY order_id)
    THEN ['duplicate_key', 'order_nr', order_nr] END) AS fault
FROM typed
