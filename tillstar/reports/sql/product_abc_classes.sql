-- uses: sales
WITH totals AS (
    SELECT product_id, sum(line_total)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, (so_far / overall)::DOUBLE AS cumulative_share,
    CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
        WHEN so_far - revenue < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
