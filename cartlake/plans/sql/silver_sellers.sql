-- uses: geo_by_zip
SELECT raw_sellers.*, geolocation_lat, geolocation_lng
FROM raw_sellers
LEFT JOIN geo_by_zip ON seller_zip_code_prefix = geolocation_zip_code_prefix
