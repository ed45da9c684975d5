-- uses: gold_sales
WITH buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS last_day,
           count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0) AS ca
    FROM gold_sales
    JOIN raw_orders USING (order_id, customer_id)
    JOIN raw_customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_unique_id, max(last_day) OVER () - last_day AS recency_days, order_count, ca,
       1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS recency_score,
       least(order_count, 5) AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY ca) - 1) // count(*) OVER () AS monetary_score
FROM buyers
