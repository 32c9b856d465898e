-- uses: clean_orders, dim_customer_history
SELECT order_id, customer_id, order_date, version_no, city, customer_type, is_current
FROM clean_orders JOIN dim_customer_history USING (customer_id)
WHERE order_date IS NOT NULL
    AND (valid_from IS NULL OR valid_from < order_date + INTERVAL 1 DAY)
    AND (valid_to IS NULL OR valid_to >= order_date + INTERVAL 1 DAY)
