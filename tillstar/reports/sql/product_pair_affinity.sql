-- uses: pair_counts
WITH supports AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id)
SELECT
    p.*, a.baskets AS count_a, b.baskets AS count_b,
    pair_count / count_a AS confidence_ab,
    pair_count / count_b AS confidence_ba,
    pair_count * (SELECT count(DISTINCT order_id) FROM basket_items) / (count_a * count_b) AS lift
FROM pair_counts p
JOIN supports a ON a.product_id = product_id_a
JOIN supports b ON b.product_id = product_id_b
WHERE pair_count >= 3
