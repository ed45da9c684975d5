-- Every row of the source tables as text, with null in the columns of the other tables.
SELECT 'orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders
UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::VARCHAR FROM raw_order_items
UNION ALL BY NAME SELECT 'payments' AS table_name, COLUMNS(*)::VARCHAR FROM raw_payments
UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
UNION ALL BY NAME SELECT 'sellers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_sellers
UNION ALL BY NAME SELECT 'reviews' AS table_name, COLUMNS(*)::VARCHAR FROM raw_reviews
UNION ALL BY NAME SELECT 'geolocation' AS table_name, COLUMNS(*)::VARCHAR FROM raw_geolocation
UNION ALL BY NAME SELECT 'translation' AS table_name, COLUMNS(*)::VARCHAR FROM raw_translation
