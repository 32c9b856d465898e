-- uses: raw_rows, readings, judged_rows
WITH fates AS (
    SELECT r.table_name, CASE
        WHEN j.line_no IS NOT NULL THEN if(j.fault IS NULL, 'written', 'rejected')
        WHEN k.filled IS NULL THEN 'skipped'
        ELSE 'repeated'
    END AS fate
    FROM raw_rows r
    LEFT JOIN judged_rows j ON j.table_name = r.table_name AND j.line_no = r.line_no
    LEFT JOIN readings k ON k.text = r.fields[1]
)
SELECT
    table_name,
    count(fate) AS rows_read,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate = 'repeated') AS rows_repeated,
    count(*) FILTER (fate = 'rejected') AS rows_rejected,
    count(*) FILTER (fate = 'written') AS rows_written
FROM unnest(['stores', 'products', 'customers', 'orders', 'order_items']) AS tables(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
