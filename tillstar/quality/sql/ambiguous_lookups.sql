-- uses: clean_orders, clean_order_items
WITH masters AS (
    SELECT 'customer' AS lookup, name_key AS match_text, customer_id AS id, line_no
    FROM judged_customers WHERE fault IS NULL
    UNION ALL
    SELECT 'product', match_text, product_id, line_no FROM judged_products WHERE fault IS NULL
),
contested AS (
    SELECT lookup, match_text, count(*) AS candidates, arg_max(id, line_no) AS winner_id
    FROM masters GROUP BY ALL HAVING candidates > 1
),
assigned AS (
    SELECT 'customer' AS lookup, customer_id AS winner_id, order_id AS row_id FROM clean_orders
    UNION ALL SELECT 'product', product_id, item_id FROM clean_order_items
)
SELECT lookup, match_text, candidates, winner_id, count(row_id) AS rows_assigned
FROM contested LEFT JOIN assigned USING (lookup, winner_id)
GROUP BY ALL
