-- uses: product_pair_affinity
WITH RECURSIVE links AS (
    SELECT unnest([product_id_a, product_id_b]) AS here,
        unnest([product_id_b, product_id_a]) AS there
    FROM product_pair_affinity
    WHERE pair_count * 20 >= count_a + count_b - pair_count
),
reach(product_id, reached) AS (
    SELECT DISTINCT product_id, product_id FROM basket_items
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
