-- uses: gold_sales, gold_deliveries_reviews, gold_products_sellers, gold_geo_customers
SELECT table_name, row_count, order_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       total::DECIMAL(20, 2) AS total
FROM (
    SELECT 'sales', count(*), count(DISTINCT order_id), sum(payment_value),
           [count(payment_value), count(payment_type)]
    FROM gold_sales
    UNION ALL
    SELECT 'deliveries_reviews', count(*), count(DISTINCT order_id), sum(review_score)::BIGINT,
           [count(delay_days), count(review_score)]
    FROM gold_deliveries_reviews
    UNION ALL
    SELECT 'products_sellers', count(*), count(DISTINCT order_id), sum(price),
           [count(product_category_name_english), count(price), count(seller_city),
            count(seller_state)]
    FROM gold_products_sellers
    UNION ALL
    SELECT 'geo_customers', count(*), count(DISTINCT order_id), NULL,
           [count(customer_zip_code_prefix), count(customer_city), count(customer_state)]
    FROM gold_geo_customers
) AS totals (table_name, row_count, order_count, total, filled)
