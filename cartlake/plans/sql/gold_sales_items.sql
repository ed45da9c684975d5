-- uses: silver_payments, silver_order_items
SELECT order_id, customer_id, payment_type, payment_value, price,
       strftime(order_purchase_timestamp, '%Y-%m') AS month_year
FROM raw_orders
JOIN silver_payments USING (order_id)
JOIN silver_order_items USING (order_id)
WHERE order_status = 'delivered'
