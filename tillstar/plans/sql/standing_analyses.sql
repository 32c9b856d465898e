-- uses: top_products_by_region, customer_value_segments
-- uses: top_product_pairs, multi_quarter_customer_share
SELECT 'top_products_by_region' AS analysis, * FROM top_products_by_region
UNION ALL BY NAME SELECT 'customer_value_segments' AS analysis, * FROM customer_value_segments
UNION ALL BY NAME SELECT 'top_product_pairs' AS analysis, * FROM top_product_pairs
UNION ALL BY NAME
SELECT 'multi_quarter_customer_share' AS analysis, * FROM multi_quarter_customer_share
