FROM raw_orders
UNION ALL BY NAME
FROM raw_order_updates
