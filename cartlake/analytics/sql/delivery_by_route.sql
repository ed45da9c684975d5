-- uses: order_shipments
SELECT seller_state, customer_state, count(*) AS shipments, avg(delay_days) AS avg_days,
       median(delay_days) AS median_days, 100 * avg(is_late::INT) AS lateness_rate_pct
FROM order_shipments
JOIN raw_sellers USING (seller_id)
JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND delay_days IS NOT NULL
GROUP BY ALL
