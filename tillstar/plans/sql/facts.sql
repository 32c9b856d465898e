-- Every fact with the rows of its four dimensions, and the raw details that audits need.
-- uses: judged_order_items, judged_orders, dim_customer, dim_product, dim_store, dim_date
SELECT
    i.item_id, i.order_id, o.status AS order_status, i.quantity, i.price AS unit_price,
    i.exact_total::DECIMAL(10, 2) AS line_total,
    c.* EXCLUDE (city), p.*, s.* EXCLUDE (city), d.*,
    date_trunc('month', d.full_date)::DATE AS month_start,
    date_trunc('quarter', d.full_date)::DATE AS quarter_start,
    max(d.full_date) OVER () AS latest_date,
    i.quantity_is_default, i.received_at AS line_at, o.received_at AS header_at
FROM judged_order_items i
LEFT JOIN (FROM judged_orders WHERE fault IS NULL) o USING (order_id)
LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_product p USING (product_id)
LEFT JOIN dim_store s ON s.store_id = o.store_id
LEFT JOIN dim_date d ON d.full_date = o.order_date
WHERE i.fault IS NULL AND (abs(i.exact_total) >= 100000000) IS NOT TRUE
