-- uses: gold_sales
SELECT grouping(year, customer_state, payment_type) AS level, year, customer_state, payment_type,
       count(*) AS payment_count, count(DISTINCT order_id) AS order_count, sum(payment_value) AS ca
FROM (SELECT *, month_year[:4]::INT AS year FROM gold_sales)
LEFT JOIN raw_customers USING (customer_id)
GROUP BY CUBE (year, customer_state, payment_type)
HAVING count(*) > 0
