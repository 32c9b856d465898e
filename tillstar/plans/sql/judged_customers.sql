-- Keyed customer rows. `fault` is null on the rows that are kept.
-- uses: readings
WITH typed AS (
    SELECT
        line_no, k.id AS customer_id, c.customer_id AS key_text, n.stripped AS name, n.name_key,
        town.filled AS city, d.day AS registration_date, t.filled AS customer_type,
        CASE
            WHEN k.id IS NULL THEN ['unreadable', 'customer_id', c.customer_id]
            WHEN c.name IS NULL THEN ['missing', 'name', NULL]
        END AS bad_value
    FROM raw_customers c
    JOIN readings k ON k.text = c.customer_id
    LEFT JOIN readings n ON n.text = c.name
    LEFT JOIN readings town ON town.text = c.city
    LEFT JOIN readings d ON d.text = c.registration_date
    LEFT JOIN readings t ON t.text = c.type
    WHERE k.filled IS NOT NULL
)
SELECT *, coalesce(bad_value, CASE
    WHEN line_no > min(line_no) FILTER (bad_value IS NULL) OVER (PARTITION BY customer_id)
    THEN ['duplicate_key', 'customer_id', key_text] END) AS fault
FROM typed
