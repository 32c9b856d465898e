-- Keyed store rows without repeats. `fault` is null on the rows that are kept.
-- uses: readings
WITH typed AS (
    SELECT
        line_no,
        k.id AS store_id,
        s.store_id AS key_text,
        array_to_string(list_transform(
            regexp_extract_all(title, '[\pL\p{Nd}]+|[^\pL\p{Nd}]+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS title,
        city,
        if(region <> '', region, 'West') AS region,
        (s.region <> '') IS NOT TRUE AS region_is_default
    FROM raw_stores s JOIN readings k ON k.text = s.store_id
    WHERE s.store_id <> ''
),
once AS (
    SELECT * FROM typed
    QUALIFY store_id IS NULL
        OR line_no = min(line_no) OVER (PARTITION BY store_id, title, city, region)
)
SELECT *, CASE
    WHEN store_id IS NULL THEN ['unreadable', 'store_id', key_text]
    WHEN line_no > min(line_no) OVER (PARTITION BY store_id)
    THEN ['duplicate_key', 'store_id', key_text]
END AS fault
FROM once
