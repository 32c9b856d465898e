-- uses: judged_customers
WITH RECURSIVE accounts AS (FROM judged_customers WHERE fault IS NULL),
neighbours AS (
    SELECT a.customer_id AS here, b.customer_id AS there, a.name_key AS one, b.name_key AS other,
        -- levenshtein counts bytes, so the code points of each pair are first mapped to ASCII.
        array_to_string(list_distinct(regexp_extract_all(one || other, '[^ -~]')), '') AS wide
    FROM accounts a JOIN accounts b USING (city, registration_date)
    WHERE a.name <> '' AND b.name <> ''
),
links AS (
    SELECT here, there FROM neighbours
    WHERE levenshtein(
        translate(one, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(other, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) = 1
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name_key)
    WHERE name_key <> ''
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
