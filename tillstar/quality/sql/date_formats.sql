-- uses: readings
WITH dates AS (
    SELECT 'raw_customers' AS table_name, registration_date AS text FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_date FROM raw_orders
),
forms AS (
    SELECT table_name, day AS parsed, CASE
        WHEN filled IS NULL THEN 'blank'
        WHEN day IS NULL THEN 'unreadable'
        WHEN text LIKE '%-%' THEN 'iso'
        WHEN text LIKE '%/%' THEN 'slash'
        ELSE 'dot'
    END AS date_form
    FROM dates LEFT JOIN readings USING (text)
)
SELECT table_name, date_form, count(*) AS row_count,
    min(parsed) AS first_date, max(parsed) AS last_date,
    count(*) FILTER (date_form <> 'iso' AND day(parsed) <= 12 AND day(parsed) <> month(parsed))
        AS swappable
FROM forms
GROUP BY ALL
