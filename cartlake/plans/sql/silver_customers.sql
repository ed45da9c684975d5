-- uses: geo_by_zip
SELECT raw_customers.*, geolocation_lat, geolocation_lng
FROM raw_customers
LEFT JOIN geo_by_zip ON customer_zip_code_prefix = geolocation_zip_code_prefix
