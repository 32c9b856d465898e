-- uses: raw_rows, readings
WITH copies AS (
    SELECT *, first(line_no) OVER same_key AS first_line_no, first(fields) OVER same_key AS firsts
    FROM raw_rows JOIN readings ON text = fields[1]
    WHERE table_name IN ('orders', 'order_items') AND filled IS NOT NULL
    WINDOW same_key AS (PARTITION BY table_name, text ORDER BY line_no)
),
cells AS (
    SELECT 'raw_' || table_name AS table_name, line_no, unnest(names) AS column_name,
        text AS key_text, first_line_no,
        unnest(firsts) AS first_value, unnest(fields) AS resent_value
    FROM copies
)
SELECT * FROM cells WHERE first_value IS DISTINCT FROM resent_value
