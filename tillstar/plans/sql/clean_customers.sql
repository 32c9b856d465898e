-- uses: judged_customers
SELECT customer_id, name, city, registration_date, customer_type
FROM judged_customers
WHERE fault IS NULL
