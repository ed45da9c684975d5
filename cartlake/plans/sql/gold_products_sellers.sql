-- uses: silver_order_items, silver_products
SELECT order_id, product_id, product_category_name_english, price,
       seller_id, seller_city, seller_state
FROM silver_order_items
JOIN silver_products USING (product_id)
JOIN raw_sellers USING (seller_id)
