-- uses: sales
SELECT year, quarter, month, month_start, sum(line_total)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE full_date IS NOT NULL
GROUP BY ALL
