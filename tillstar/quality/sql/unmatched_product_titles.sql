-- uses: judged_order_items
WITH loose AS (
    SELECT title_key, arg_max(product_id, line_no) AS suggested_product_id
    FROM judged_products
    WHERE fault IS NULL AND title_key <> ''
    GROUP BY title_key
)
SELECT product_text, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units, suggested_product_id
FROM judged_order_items LEFT JOIN loose USING (title_key)
WHERE fault IS NULL AND product_id IS NULL
GROUP BY ALL
