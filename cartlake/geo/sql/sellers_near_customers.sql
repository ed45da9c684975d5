-- uses: silver_customers, zip_distances
SELECT customer_zip_code_prefix, customer_count,
       count(*) FILTER (km <= 100) AS sellers_within_100km, min(km) AS nearest_km
FROM (
    SELECT customer_zip_code_prefix, count(*) AS customer_count
    FROM silver_customers
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (FROM zip_distances JOIN raw_sellers USING (seller_zip_code_prefix))
    USING (customer_zip_code_prefix)
GROUP BY ALL
