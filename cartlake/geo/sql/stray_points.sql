WITH points AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           median(geolocation_lat) OVER prefix AS median_lat,
           median(geolocation_lng) OVER prefix AS median_lng
    FROM raw_geolocation
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    WINDOW prefix AS (PARTITION BY geolocation_zip_code_prefix)
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - median_lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(median_lat)) * sin(radians(lng - median_lng) / 2) ^ 2
    ))) AS km
    FROM points
)
SELECT geolocation_zip_code_prefix, count(*) AS point_count,
       count(*) FILTER (km > 50) AS stray_count, median_lat, median_lng,
       avg(lat) FILTER (km <= 50) AS clean_lat, avg(lng) FILTER (km <= 50) AS clean_lng
FROM measured
GROUP BY ALL
HAVING stray_count > 0
