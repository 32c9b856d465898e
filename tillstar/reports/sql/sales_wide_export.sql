-- uses: facts
SELECT
    item_id, order_id, order_status, full_date AS order_date, month_start,
    customer_id, full_name, customer_type, product_id, product_title, category,
    store_id, store_title, region, quantity, unit_price, line_total
FROM facts
