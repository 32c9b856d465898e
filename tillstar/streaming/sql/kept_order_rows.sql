-- uses: judged_orders
SELECT order_id, customer_id, store_id, order_date, status, line_no
FROM judged_orders
WHERE fault IS NULL
