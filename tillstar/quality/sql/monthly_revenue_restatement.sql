-- uses: sales
WITH timed AS (
    SELECT month_start, line_total,
        epoch_us(greatest(line_at, header_at)) >= epoch_us(month_start + INTERVAL 1 MONTH) AS late
    FROM sales
    WHERE full_date IS NOT NULL
)
SELECT
    month_start,
    coalesce(sum(line_total) FILTER (NOT late), 0)::DECIMAL(20, 2) AS revenue_at_close,
    coalesce(sum(line_total) FILTER (late), 0)::DECIMAL(20, 2) AS late_revenue,
    coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS final_revenue,
    count(*) FILTER (late) AS late_lines
FROM timed
GROUP BY month_start
