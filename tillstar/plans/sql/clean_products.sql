-- uses: judged_products
SELECT product_id, title, category, cost FROM judged_products WHERE fault IS NULL
