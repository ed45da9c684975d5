-- uses: gold_sales
WITH purchases AS (
    SELECT customer_unique_id, payment_value, month_year,
           min(month_year) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM gold_sales
    JOIN raw_customers USING (customer_id)
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS size FROM purchases GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', strptime(cohort_month, '%Y-%m'), strptime(month_year, '%Y-%m'))
           AS months_since,
       count(DISTINCT customer_unique_id) AS buyers,
       sum(payment_value) AS ca,
       100 * count(DISTINCT customer_unique_id) / max(size) AS retention_pct
FROM purchases
JOIN sizes USING (cohort_month)
GROUP BY ALL
