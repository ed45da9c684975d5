-- uses: gold_sales
SELECT count(total) AS order_count, sum(total) AS total_revenue, avg(total) AS average_cart
FROM (SELECT sum(payment_value) AS total FROM gold_sales GROUP BY order_id)
