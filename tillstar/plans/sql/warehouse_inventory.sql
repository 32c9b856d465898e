-- uses: cleaning_account, star_schema_keys, clean_order_items, revenue_over_time
SELECT 'stg' AS layer, table_name, rows_read AS row_count, NULL::DECIMAL(20, 2) AS amount
FROM cleaning_account
UNION ALL
SELECT 'slv', table_name, rows_written,
    if(table_name = 'order_items', (SELECT sum(price) FROM clean_order_items), NULL)::DECIMAL(20, 2)
FROM cleaning_account
UNION ALL
SELECT 'gold', table_name, row_count,
    if(table_name = 'fact_sales', (SELECT sum(line_total) FROM fact_sales), NULL)::DECIMAL(20, 2)
FROM star_schema_keys
UNION ALL
SELECT 'gold', 'v_revenue_over_time', count(*), sum(revenue)::DECIMAL(20, 2) FROM revenue_over_time
