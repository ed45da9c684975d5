WITH stages AS (
    SELECT order_id, order_status,
           unnest([1, 2, 3, 4]) AS step,
           unnest(['purchase', 'approval', 'carrier', 'customer']) AS stage,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS reached_at
    FROM raw_orders
)
SELECT order_id, order_status, stage,
       lag(stage) OVER timeline AS previous_stage,
       (epoch_us(lag(reached_at) OVER timeline) - epoch_us(reached_at)) // 1000000 AS seconds_early
FROM stages
WHERE reached_at IS NOT NULL
WINDOW timeline AS (PARTITION BY order_id ORDER BY step)
QUALIFY reached_at < lag(reached_at) OVER timeline
