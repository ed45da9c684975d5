-- uses: gold_sales
SELECT *,
       round(10000 * ca / nullif(sum(ca) OVER (PARTITION BY customer_state), 0)) / 100 AS percentage
FROM (
    SELECT customer_state, customer_city,
           count(DISTINCT order_id) AS order_count, sum(payment_value) AS ca
    FROM gold_sales
    JOIN raw_customers USING (customer_id)
    GROUP BY ALL
)
