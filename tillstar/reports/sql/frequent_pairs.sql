-- uses: pair_counts
SELECT product_id_a, product_id_b, pair_count AS estimated_count
FROM pair_counts
WHERE pair_count * 500 >= (SELECT count(DISTINCT order_id) FROM basket_items)
