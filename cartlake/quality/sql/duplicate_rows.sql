-- uses: silver_order_items, silver_payments
SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (
    SELECT 'orders', count(*), count(DISTINCT t) FROM raw_orders t
    UNION ALL SELECT 'customers', count(*), count(DISTINCT t) FROM raw_customers t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT t) FROM silver_order_items t
    UNION ALL SELECT 'payments', count(*), count(DISTINCT t) FROM silver_payments t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM raw_products t
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT t) FROM raw_sellers t
    UNION ALL SELECT 'reviews', count(*), count(DISTINCT t) FROM raw_reviews t
    UNION ALL SELECT 'geolocation', count(*), count(DISTINCT t) FROM raw_geolocation t
    UNION ALL SELECT 'translation', count(*), count(DISTINCT t) FROM raw_translation t
) AS counts (table_name, row_count, distinct_rows)
