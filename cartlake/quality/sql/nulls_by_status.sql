SELECT order_status,
       count(*) - count(order_approved_at) AS null_approved,
       count(*) - count(order_delivered_carrier_date) AS null_carrier,
       count(*) - count(order_delivered_customer_date) AS null_customer
FROM raw_orders
GROUP BY ALL
ORDER BY order_status NULLS FIRST
