-- uses: judged_order_items
SELECT item_id, order_id, product_id, quantity, price FROM judged_order_items WHERE fault IS NULL
