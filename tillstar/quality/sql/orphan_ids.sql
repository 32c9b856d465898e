-- uses: clean_stores, clean_orders, clean_order_items
SELECT 'item_without_order' AS problem, order_id AS ref_id, count(*) AS row_count
FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'order_unknown_store', store_id, count(*)
FROM clean_orders ANTI JOIN clean_stores USING (store_id)
WHERE store_id IS NOT NULL
GROUP BY store_id
UNION ALL
SELECT 'order_without_items', order_id, 1
FROM clean_orders ANTI JOIN clean_order_items USING (order_id)
