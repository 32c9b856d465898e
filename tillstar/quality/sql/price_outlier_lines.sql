-- uses: clean_order_items
WITH priced AS (
    SELECT item_id, product_id, price
    FROM clean_order_items
    WHERE product_id IS NOT NULL AND price > 0
),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE price >= 10 * median_price OR 10 * price <= median_price
