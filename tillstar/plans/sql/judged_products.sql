-- Keyed product rows. `fault` is null on the rows that are kept.
-- uses: readings
WITH typed AS (
    SELECT
        line_no, k.id AS product_id, p.product_id AS key_text, title, category, c.amount AS cost,
        t.stripped AS match_text, t.title_key,
        CASE
            WHEN k.id IS NULL THEN ['unreadable', 'product_id', p.product_id]
            WHEN title IS NULL THEN ['missing', 'title', NULL]
            WHEN p.cost <> '' AND c.amount IS NULL THEN ['unreadable', 'cost', p.cost]
        END AS bad_value
    FROM raw_products p
    JOIN readings k ON k.text = p.product_id
    LEFT JOIN readings t ON t.text = p.title
    LEFT JOIN readings c ON c.text = p.cost
    WHERE p.product_id <> ''
)
SELECT *, coalesce(bad_value, CASE
    WHEN line_no > min(line_no) FILTER (bad_value IS NULL) OVER (PARTITION BY product_id)
    THEN ['duplicate_key', 'product_id', key_text] END) AS fault
FROM typed
