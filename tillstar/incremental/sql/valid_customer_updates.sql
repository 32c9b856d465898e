-- uses: readings
SELECT line_no, received_at, k.id AS customer_id, n.stripped AS full_name, town.filled AS city,
    t.filled AS customer_type, d.day AS registration_date
FROM raw_customer_updates u
JOIN readings k ON k.text = u.customer_id
JOIN readings n ON n.text = u.name
LEFT JOIN readings town ON town.text = u.city
LEFT JOIN readings d ON d.text = u.registration_date
LEFT JOIN readings t ON t.text = u.type
WHERE k.id IS NOT NULL
