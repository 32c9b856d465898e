-- uses: basket_items
WITH RECURSIVE needed AS (
    SELECT greatest((count(DISTINCT order_id) + 1999) // 2000, 3) AS baskets FROM basket_items
),
occurrences(order_id, products) AS (
    SELECT order_id, [product_id] FROM basket_items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN basket_items USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM needed)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS basket_count
FROM occurrences
WHERE len(products) > 1
GROUP BY products
