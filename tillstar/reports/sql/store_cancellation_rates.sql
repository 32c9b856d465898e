-- uses: clean_orders, clean_stores
SELECT
    store_id,
    date_trunc('quarter', order_date)::DATE AS quarter_start,
    region,
    count(*) AS order_count,
    count(*) FILTER (status = 'cancelled') AS cancelled_count,
    count(*) - count(status) AS no_status_count,
    ((20000 * cancelled_count + count(status)) // nullif(2 * count(status), 0) * 0.01)
        ::DECIMAL(5, 2) AS cancelled_pct
FROM clean_orders JOIN clean_stores USING (store_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
