-- uses: facts
SELECT item_id, order_id, customer_id, product_id, store_id, full_date AS order_date,
    order_status, quantity, unit_price, line_total
FROM facts
