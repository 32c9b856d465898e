-- uses: raw_rows
SELECT
    table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY line_no) AS row_no,
    fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4,
    fields[5] AS field_5
FROM raw_rows
