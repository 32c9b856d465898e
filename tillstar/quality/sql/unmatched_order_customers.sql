-- uses: judged_orders
SELECT order_id, order_nr, customer_name
FROM judged_orders
WHERE fault IS NULL AND customer_id IS NULL
