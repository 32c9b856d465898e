-- uses: sales
SELECT DISTINCT order_id, product_id, product_title FROM sales WHERE product_id IS NOT NULL
