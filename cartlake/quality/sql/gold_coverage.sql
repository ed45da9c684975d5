-- uses: silver_payments, silver_order_items
SELECT gold_table, outcome, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'sales', payment_value,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN order_status IS NULL THEN 'no_status'
                WHEN order_status = 'canceled' THEN 'canceled'
                ELSE 'kept' END
    FROM silver_payments LEFT JOIN raw_orders o USING (order_id)
    UNION ALL
    SELECT 'deliveries_reviews', NULL,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN order_status = 'delivered' THEN 'kept'
                ELSE 'not_delivered' END
    FROM raw_reviews LEFT JOIN raw_orders o USING (order_id)
    UNION ALL
    SELECT 'products_sellers', price,
           CASE WHEN seller_id NOT IN (SELECT seller_id FROM raw_sellers) THEN 'unknown_seller'
                WHEN product_id NOT IN (SELECT product_id FROM raw_products) THEN 'unknown_product'
                ELSE 'kept' END
    FROM silver_order_items
    UNION ALL
    SELECT 'geo_customers', NULL,
           if(customer_id IN (SELECT customer_id FROM raw_customers), 'kept', 'unknown_customer')
    FROM raw_orders
) AS outcomes (gold_table, amount, outcome)
GROUP BY 1, 2
