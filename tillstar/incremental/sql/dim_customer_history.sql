-- uses: dim_customer, valid_customer_updates
WITH states AS (
    SELECT * EXCLUDE (customer_key) FROM dim_customer
    UNION ALL BY NAME
    SELECT * FROM valid_customer_updates
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, received_at)
),
changes AS (
    SELECT *, (full_name, city, customer_type, registration_date) AS state,
        make_timestamp(epoch_us(received_at)) AS valid_from
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST)
)
SELECT
    customer_id, (row_number() OVER in_time)::INT AS version_no,
    full_name, city, customer_type, registration_date,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
