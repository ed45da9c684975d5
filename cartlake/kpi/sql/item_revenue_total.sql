-- uses: distinct_item_prices
SELECT sum(total) AS total_ca, avg(total) AS average_cart
FROM (SELECT sum(price) AS total FROM distinct_item_prices GROUP BY order_id)
