-- The quarters in which each customer has a dated sale.
-- uses: sales
SELECT DISTINCT customer_id, quarter_start, 4 * year + quarter AS quarter_no
FROM sales
WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
