-- uses: gold_sales_items
SELECT avg(total) AS average_cart
FROM (SELECT sum(payment_value) AS total FROM gold_sales_items GROUP BY order_id)
