-- uses: basket_items
SELECT a.product_title AS product_a, b.product_title AS product_b, count(*) AS pair_count
FROM basket_items a JOIN basket_items b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 10
