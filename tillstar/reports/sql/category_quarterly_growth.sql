-- uses: sales
WITH totals AS (
    SELECT category, quarter_start, coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue
    FROM sales
    WHERE full_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    t.*,
    q.revenue AS prior_quarter_revenue,
    y.revenue AS prior_year_revenue,
    CASE WHEN q.revenue > 0 THEN (t.revenue - q.revenue) / q.revenue END::DOUBLE AS quarter_growth,
    CASE WHEN y.revenue > 0 THEN (t.revenue - y.revenue) / y.revenue END::DOUBLE AS year_growth
FROM totals t
LEFT JOIN totals q ON q.category IS NOT DISTINCT FROM t.category
    AND q.quarter_start = t.quarter_start - INTERVAL 3 MONTHS
LEFT JOIN totals y ON y.category IS NOT DISTINCT FROM t.category
    AND y.quarter_start = t.quarter_start - INTERVAL 1 YEAR
