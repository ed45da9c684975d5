SELECT count(*) AS delivered_orders,
       count(*) - count(order_approved_at) AS without_approval,
       count(*) - count(order_delivered_carrier_date) AS without_carrier_date,
       count(*) - count(order_delivered_customer_date) AS without_customer_date
FROM raw_orders
WHERE order_status = 'delivered'
