-- The keys 1 to N may be given out in any order; this is one of them.
-- uses: facts
SELECT row_number() OVER (ORDER BY item_id) AS sales_key,
    order_id, item_id, customer_key, product_key, store_key, date_key,
    order_status, quantity, unit_price, line_total
FROM facts
