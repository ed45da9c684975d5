SELECT geolocation_zip_code_prefix, count(*) AS count
FROM raw_geolocation
GROUP BY ALL
HAVING count(*) > 1
