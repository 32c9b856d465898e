-- uses: sales
SELECT
    month_start,
    count(*) AS line_count,
    coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
    count(*) FILTER (quantity_is_default) AS default_qty_lines,
    coalesce(sum(line_total) FILTER (quantity_is_default), 0)::DECIMAL(20, 2)
        AS default_qty_revenue,
    count(*) FILTER (region_is_default) AS default_region_lines,
    coalesce(sum(line_total) FILTER (region_is_default), 0)::DECIMAL(20, 2)
        AS default_region_revenue
FROM sales
LEFT JOIN (SELECT store_id, region_is_default FROM judged_stores WHERE fault IS NULL)
    USING (store_id)
WHERE full_date IS NOT NULL
GROUP BY month_start
