SELECT table_name[5:] AS table_name,
       column_name,
       ordinal_position AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_order_items', 'raw_payments',
                     'raw_products', 'raw_sellers', 'raw_reviews', 'raw_geolocation',
                     'raw_translation')
