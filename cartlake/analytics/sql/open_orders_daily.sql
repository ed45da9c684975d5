WITH taken AS (
    SELECT customer_state,
           order_purchase_timestamp::DATE AS bought,
           order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised
    FROM raw_orders
    LEFT JOIN raw_customers USING (customer_id)
    WHERE order_status <> 'canceled'
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM taken
)
SELECT day, customer_state, count(*) AS open_orders,
       count(*) FILTER (promised < day) AS overdue_orders
FROM calendar
JOIN taken ON bought <= day AND day < coalesce(arrived, 'infinity')
GROUP BY ALL
