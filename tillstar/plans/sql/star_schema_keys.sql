-- uses: fact_sales
WITH own AS (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count,
        min(customer_key) AS min_key, max(customer_key) AS max_key
    FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), min(product_key), max(product_key) FROM dim_product
    UNION ALL SELECT 'dim_store', count(*), min(store_key), max(store_key) FROM dim_store
    UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key) FROM dim_date
    UNION ALL SELECT 'fact_sales', count(*), min(sales_key), max(sales_key) FROM fact_sales
),
used AS (
    SELECT 'dim_customer' AS table_name, count(DISTINCT customer_key) AS keys_used,
        count(*) - count(customer_key) AS facts_without
    FROM fact_sales
    UNION ALL
    SELECT 'dim_product', count(DISTINCT product_key), count(*) - count(product_key) FROM fact_sales
    UNION ALL
    SELECT 'dim_store', count(DISTINCT store_key), count(*) - count(store_key) FROM fact_sales
    UNION ALL
    SELECT 'dim_date', count(DISTINCT date_key), count(*) - count(date_key) FROM fact_sales
)
SELECT * FROM own LEFT JOIN used USING (table_name)
