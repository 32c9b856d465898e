-- Every distinct text in the five exports, and how it reads as an id, number, date or name.
WITH texts(text) AS (
    SELECT unnest([customer_id, name, city, registration_date, type]) FROM raw_customers
    UNION SELECT unnest([customer_id, name, city, registration_date, type])
        FROM raw_customer_updates
    UNION SELECT unnest([order_nr, customer_name, store, order_date, status]) FROM raw_orders
    UNION SELECT unnest([item, order_nr, product, qty, price]) FROM raw_order_items
    UNION SELECT unnest([product_id, title, category, cost]) FROM raw_products
    UNION SELECT unnest([store_id, title, city, region]) FROM raw_stores
),
bare AS (
    SELECT text, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM texts
    WHERE text IS NOT NULL
),
shapes AS (
    SELECT
        *,
        regexp_extract_all(lower(text), '[^\t-\r\x85\pZ]+') AS words,
        CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN stripped END AS number,
        CASE
            WHEN regexp_full_match(stripped, '\d{4}-\d\d?-\d\d?') THEN string_split(stripped, '-')
            WHEN regexp_full_match(stripped, '\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}')
                THEN list_reverse(regexp_split_to_array(stripped, '[/.]'))
        END AS ymd
    FROM bare
)
SELECT
    text,
    stripped,
    nullif(stripped, '') AS filled,
    CASE WHEN regexp_full_match(stripped, '[+-]?\d+') THEN TRY_CAST(stripped AS BIGINT) END AS id,
    TRY_CAST(trunc(TRY_CAST(number AS DECIMAL(38, 18))) AS BIGINT) AS whole,
    TRY_CAST(round(TRY_CAST(number AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS amount,
    CASE WHEN ymd[1] <> '0000' THEN TRY_CAST(array_to_string(ymd, '-') AS DATE) END AS day,
    array_to_string(list_sort(words), ' ') AS name_key,
    array_to_string(words, ' ') AS title_key
FROM shapes
