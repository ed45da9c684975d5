-- uses: geo_by_zip
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix,
           radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM geo_by_zip
    WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT a.prefix AS customer_zip_code_prefix,
       b.prefix AS seller_zip_code_prefix,
       2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2
           + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2))) AS km
FROM places a
JOIN places b ON b.prefix IN (SELECT seller_zip_code_prefix FROM raw_sellers)
