-- uses: clean_orders, facts
SELECT
    order_id, order_date, status,
    count(item_id) AS line_count,
    count(DISTINCT product_id) AS product_count,
    count(item_id) - count(line_total) AS unpriced_lines,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(line_total)::DECIMAL(20, 2) AS order_total
FROM clean_orders LEFT JOIN facts USING (order_id)
GROUP BY ALL
