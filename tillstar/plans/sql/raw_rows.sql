-- The rows of all five exports, with their text as a list.
SELECT 'customers' AS table_name, line_no,
    [customer_id, name, city, registration_date, type] AS fields,
    ['customer_id', 'name', 'city', 'registration_date', 'type'] AS names
FROM raw_customers
UNION ALL
SELECT 'orders', line_no, [order_nr, customer_name, store, order_date, status],
    ['order_nr', 'customer_name', 'store', 'order_date', 'status']
FROM raw_orders
UNION ALL
SELECT 'order_items', line_no, [item, order_nr, product, qty, price],
    ['item', 'order_nr', 'product', 'qty', 'price']
FROM raw_order_items
UNION ALL
SELECT 'products', line_no, [product_id, title, category, cost],
    ['product_id', 'title', 'category', 'cost']
FROM raw_products
UNION ALL
SELECT 'stores', line_no, [store_id, title, city, region], ['store_id', 'title', 'city', 'region']
FROM raw_stores
