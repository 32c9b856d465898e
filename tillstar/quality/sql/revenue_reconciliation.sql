-- uses: facts
WITH sorted AS (
    SELECT item_id, line_total, CASE
        WHEN header_at IS NULL THEN 'no_order'
        WHEN order_status IS NULL THEN 'no_status'
        WHEN order_status = 'cancelled' THEN 'cancelled'
        WHEN date_key IS NULL THEN 'no_date'
        WHEN store_key IS NULL THEN 'no_store'
        WHEN product_key IS NULL THEN 'no_product'
        WHEN customer_key IS NULL THEN 'no_customer'
        ELSE 'complete'
    END AS bucket
    FROM facts
)
SELECT bucket, count(item_id) AS line_count, count(item_id) - count(line_total) AS unpriced_lines,
    coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS amount
FROM unnest(['no_order', 'no_status', 'cancelled', 'no_date', 'no_store', 'no_product',
    'no_customer', 'complete']) AS buckets(bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY bucket
