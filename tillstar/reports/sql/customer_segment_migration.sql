-- uses: yearly_segments
SELECT
    coalesce(earlier.segment, 'Inactive') AS previous_segment,
    coalesce(later.segment, 'Inactive') AS current_segment,
    count(*) AS customer_count,
    coalesce(sum(earlier.total_revenue), 0)::DECIMAL(20, 2) AS previous_revenue,
    coalesce(sum(later.total_revenue), 0)::DECIMAL(20, 2) AS current_revenue
FROM (FROM yearly_segments WHERE NOT is_current) earlier
FULL JOIN (FROM yearly_segments WHERE is_current) later USING (customer_id)
GROUP BY ALL
