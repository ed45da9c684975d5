SELECT count(*) AS rows_before, count(DISTINCT geolocation_zip_code_prefix) AS rows_after
FROM raw_geolocation
