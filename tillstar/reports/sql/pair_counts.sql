-- uses: basket_items
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS pair_count
FROM basket_items a JOIN basket_items b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
