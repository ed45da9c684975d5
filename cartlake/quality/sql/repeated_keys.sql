WITH keys (table_name, key_columns, copies, versions) AS (
    SELECT 'orders', 'order_id', count(*), count(DISTINCT t)
    FROM raw_orders t GROUP BY order_id
    UNION ALL SELECT 'customers', 'customer_id', count(*), count(DISTINCT t)
    FROM raw_customers t GROUP BY customer_id
    UNION ALL SELECT 'order_items', 'order_id, order_item_id', count(*), count(DISTINCT t)
    FROM raw_order_items t GROUP BY order_id, order_item_id
    UNION ALL SELECT 'payments', 'order_id, payment_sequential', count(*), count(DISTINCT t)
    FROM raw_payments t GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'products', 'product_id', count(*), count(DISTINCT t)
    FROM raw_products t GROUP BY product_id
    UNION ALL SELECT 'sellers', 'seller_id', count(*), count(DISTINCT t)
    FROM raw_sellers t GROUP BY seller_id
    UNION ALL SELECT 'reviews', 'review_id', count(*), count(DISTINCT t)
    FROM raw_reviews t GROUP BY review_id
    UNION ALL SELECT 'translation', 'product_category_name', count(*), count(DISTINCT t)
    FROM raw_translation t GROUP BY product_category_name
)
SELECT table_name, key_columns, count(*) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       max(copies) AS most_rows
FROM keys
GROUP BY ALL
