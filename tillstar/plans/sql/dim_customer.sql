-- uses: clean_customers
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id, name AS full_name, city, customer_type, registration_date
FROM clean_customers
