SELECT order_id, customer_id, customer_zip_code_prefix, customer_city, customer_state
FROM raw_orders
JOIN raw_customers USING (customer_id)
