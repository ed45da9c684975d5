-- uses: silver_order_items, order_outcomes
SELECT *
FROM (
    SELECT order_id, seller_id,
           count(*) AS items, sum(price) AS price, sum(freight_value) AS freight
    FROM silver_order_items
    GROUP BY ALL
)
JOIN order_outcomes USING (order_id)
