-- uses: gold_sales
WITH sales AS (
    SELECT order_id, payment_value, order_purchase_timestamp::DATE AS day
    FROM gold_sales
    JOIN raw_orders USING (order_id)
), days AS (
    SELECT day, count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0) AS ca
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE FROM sales)
        AS calendar (day)
    LEFT JOIN sales USING (day)
    GROUP BY ALL
)
SELECT *,
       avg(ca) OVER (ORDER BY day ROWS 6 PRECEDING) AS ca_7d_avg,
       sum(ca) OVER (PARTITION BY year(day) ORDER BY day) AS ca_year_to_date
FROM days
