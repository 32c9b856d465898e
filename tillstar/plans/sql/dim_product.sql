-- uses: clean_products
SELECT row_number() OVER (ORDER BY product_id) AS product_key,
    product_id, title AS product_title, category, cost AS unit_cost
FROM clean_products
