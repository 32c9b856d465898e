-- uses: raw_rows, readings
WITH cells AS (
    SELECT 'raw_' || table_name AS table_name, line_no, unnest(names) AS column_name,
        unnest(fields) AS text
    FROM raw_rows
),
text_columns AS (
    SELECT DISTINCT table_name, column_name
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND table_name IN (
        'raw_customers', 'raw_orders', 'raw_order_items', 'raw_products', 'raw_stores')
)
SELECT
    table_name,
    column_name,
    count(line_no) AS row_count,
    count(line_no) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '' AND stripped = '') AS space_count,
    count(*) FILTER (filled <> text) AS padded_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length
FROM text_columns
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN readings USING (text)
GROUP BY ALL
