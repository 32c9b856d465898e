-- uses: sales
SELECT month_start, count(*) AS line_count, sum(line_total)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE full_date IS NOT NULL
GROUP BY month_start
