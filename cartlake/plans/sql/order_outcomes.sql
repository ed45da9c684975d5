SELECT *,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delay_days,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
FROM raw_orders
