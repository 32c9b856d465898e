-- uses: judged_rows
SELECT 'raw_' || table_name AS table_name, line_no,
    fault[1] AS reason, fault[2] AS column_name, fault[3] AS raw_value
FROM judged_rows
WHERE fault IS NOT NULL
UNION ALL
SELECT 'raw_order_items', line_no, 'total_overflow', 'qty', qty
FROM judged_order_items
WHERE fault IS NULL AND abs(exact_total) >= 100000000
