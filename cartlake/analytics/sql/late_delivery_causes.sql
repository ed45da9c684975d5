-- uses: order_outcomes
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month_year,
       CASE WHEN order_delivered_carrier_date > deadline THEN 'late_handover'
            WHEN order_delivered_carrier_date <= deadline THEN 'slow_transport'
            ELSE 'unknown'
       END AS cause,
       count(*) AS late_orders,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
           / 86400e6) AS avg_days_late,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month_year)) / 100 AS percentage
FROM order_outcomes
LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS deadline FROM raw_order_items GROUP BY ALL)
    USING (order_id)
WHERE order_status = 'delivered' AND is_late
GROUP BY 1, 2
