-- uses: yearly_segments
SELECT customer_id, full_name, total_revenue, segment FROM yearly_segments WHERE is_current
