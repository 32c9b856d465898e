-- uses: raw_rows, readings
SELECT
    'raw_' || table_name AS table_name,
    id AS key_id,
    count(*) AS row_count,
    count(DISTINCT text) AS spellings,
    count(DISTINCT fields[2:]) AS versions,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no
FROM raw_rows JOIN readings ON text = fields[1]
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
