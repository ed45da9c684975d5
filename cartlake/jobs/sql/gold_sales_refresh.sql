-- uses: orders_upsert, silver_payments
SELECT order_id, customer_id, payment_value, payment_type,
       strftime(order_purchase_timestamp, '%Y-%m') AS month_year
FROM orders_upsert
JOIN silver_payments USING (order_id)
WHERE order_status <> 'canceled'
