WITH mean_delay AS (
    SELECT round_even(avg(date_diff('second', order_purchase_timestamp, order_approved_at)), 0)
    FROM raw_orders
)
SELECT order_id,
       order_status,
       CASE WHEN order_approved_at IS NULL AND order_status = 'delivered' THEN 'missing'
            WHEN order_approved_at < order_purchase_timestamp THEN 'before_purchase'
       END AS reason,
       order_approved_at AS old_approved_at,
       order_purchase_timestamp + to_seconds((FROM mean_delay)) AS new_approved_at,
       (FROM mean_delay)::BIGINT AS mean_delay_seconds
FROM raw_orders
WHERE reason IS NOT NULL AND (FROM mean_delay) IS NOT NULL
