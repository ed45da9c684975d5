-- uses: order_shipments, zip_distances
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS shipments, avg(delay_days) AS avg_days,
       100 * avg(is_late::INT) AS lateness_rate_pct, sum(freight) AS freight_total
FROM order_shipments
LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN zip_distances USING (customer_zip_code_prefix, seller_zip_code_prefix)
WHERE order_status = 'delivered'
GROUP BY ALL
