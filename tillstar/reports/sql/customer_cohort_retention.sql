-- uses: customer_quarters
WITH members AS (
    SELECT customer_id, min(quarter_start) AS cohort_start, min(quarter_no) AS first_no,
        count(*) OVER (PARTITION BY min(quarter_start)) AS cohort_size
    FROM customer_quarters
    GROUP BY customer_id
)
SELECT
    cohort_start,
    (quarter_no - first_no)::INT AS quarters_since,
    count(*) AS active_customers,
    cohort_size,
    ((20000 * count(*) + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM customer_quarters JOIN members USING (customer_id)
GROUP BY cohort_start, quarters_since, cohort_size
