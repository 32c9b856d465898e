-- uses: judged_stores, judged_products, judged_customers, judged_orders, judged_order_items
SELECT 'stores' AS table_name, line_no, fault FROM judged_stores
UNION ALL SELECT 'products', line_no, fault FROM judged_products
UNION ALL SELECT 'customers', line_no, fault FROM judged_customers
UNION ALL SELECT 'orders', line_no, fault FROM judged_orders
UNION ALL SELECT 'order_items', line_no, fault FROM judged_order_items
