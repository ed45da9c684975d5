WITH positions AS (
    SELECT geolocation_zip_code_prefix,
           avg(geolocation_lat) AS geolocation_lat,
           avg(geolocation_lng) AS geolocation_lng
    FROM raw_geolocation
    GROUP BY ALL
), usual_places AS (
    SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state
    FROM raw_geolocation
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY geolocation_zip_code_prefix
        ORDER BY count(*) DESC, geolocation_city DESC, geolocation_state DESC
    ) = 1
)
SELECT *
FROM positions
JOIN usual_places USING (geolocation_zip_code_prefix)
