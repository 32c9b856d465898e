-- uses: warehouse_inventory, rejected_rows
WITH found AS (
    SELECT
        if(reason = 'total_overflow', 'gold', 'slv') AS layer,
        if(reason = 'total_overflow', 'fact_sales', table_name[5:]) AS table_name,
        count(*) AS violations,
        min(line_no) AS first_line_no
    FROM rejected_rows
    GROUP BY 1, 2
),
steps AS (
    SELECT *, list_position(['stg', 'slv', 'gold'], layer) AS step
    FROM warehouse_inventory LEFT JOIN found USING (layer, table_name)
    WHERE table_name <> 'v_revenue_over_time'
),
run AS (SELECT *, coalesce(min(step) FILTER (violations > 0) OVER (), 4) AS stops_at FROM steps)
SELECT
    layer,
    table_name,
    CASE WHEN step < stops_at THEN 'published' WHEN step = stops_at THEN 'rolled_back'
        ELSE 'not_run' END AS outcome,
    CASE WHEN step <= stops_at THEN coalesce(violations, 0) END AS violations,
    CASE WHEN step <= stops_at THEN first_line_no END AS first_line_no,
    CASE WHEN step < stops_at THEN row_count END AS published_rows
FROM run
