WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM members) / orders_a / orders_b AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
