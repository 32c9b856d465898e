-- uses: sales
WITH totals AS (
    SELECT
        p.product_id, p.category,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
        count(item_id) - count(line_total + p.unit_cost) AS uncosted_lines,
        sum(line_total - quantity * p.unit_cost::DECIMAL(28, 2))::DECIMAL(38, 2) AS margin
    FROM dim_product p LEFT JOIN sales USING (product_key)
    GROUP BY ALL
)
SELECT *, CASE WHEN revenue > 0 THEN margin / revenue END::DOUBLE AS margin_share FROM totals
