-- uses: customer_quarters
SELECT
    count(CASE WHEN quarters > 1 THEN 1 END) AS multi_quarter,
    count(quarters) AS total,
    ((20000 * multi_quarter + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_multi_quarter
FROM (SELECT count(*) AS quarters FROM customer_quarters GROUP BY customer_id)
