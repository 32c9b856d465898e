-- uses: dim_customer, valid_customer_updates
WITH latest AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (line_no, received_at)
    FROM valid_customer_updates
    ORDER BY customer_id, received_at DESC, line_no DESC
)
SELECT *, 'unchanged' AS change FROM dim_customer ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_key, u.*, if(
    (u.full_name, u.city, u.customer_type, u.registration_date)
        IS DISTINCT FROM (d.full_name, d.city, d.customer_type, d.registration_date),
    'updated', 'unchanged')
FROM dim_customer d JOIN latest u USING (customer_id)
UNION ALL
SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY customer_id), *, 'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_id)
