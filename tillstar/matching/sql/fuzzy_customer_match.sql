-- Compares every unknown name with every customer name of a length that allows one edit.
-- uses: unmatched_order_customers
WITH folded AS (
    SELECT text,
        array_to_string(list_sort(regexp_extract_all(strip_accents(name_key), '[^ ]+')), ' ') AS key
    FROM readings
),
accounts AS (
    SELECT c.customer_id, line_no, key,
        unnest([length(key) - 1, length(key), length(key) + 1]) AS fits
    FROM judged_customers c JOIN raw_customers r USING (line_no) JOIN folded ON text = r.name
    WHERE fault IS NULL AND key <> ''
),
near AS (
    SELECT text AS customer_name, customer_id, line_no,
        -- levenshtein counts bytes, so the code points of each pair are first mapped to ASCII.
        array_to_string(list_distinct(regexp_extract_all(f.key || a.key, '[^ -~]')), '') AS wide,
        levenshtein(
            translate(f.key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(a.key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM (FROM folded SEMI JOIN unmatched_order_customers ON text = customer_name) f
    JOIN accounts a ON a.fits = length(f.key)
    WHERE f.key <> '' AND (left(f.key, 2) = left(a.key, 2) OR right(f.key, 2) = right(a.key, 2)
        OR length(f.key) < 5)
)
SELECT order_id, count(customer_id) AS candidates,
    first(customer_id ORDER BY edits, line_no DESC) AS suggested_customer_id,
    min(edits)::INT AS distance
FROM unmatched_order_customers LEFT JOIN (FROM near WHERE edits <= 1) USING (customer_name)
GROUP BY order_id
