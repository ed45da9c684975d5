-- strip_accents recomposes what is left, which changes nothing in Latin script.
WITH folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(geolocation_city)), '[\s\v]+', ' ', 'g'), ' ')
        AS city
    FROM raw_geolocation
)
SELECT geolocation_zip_code_prefix, city, geolocation_state AS state, count(*) AS votes,
       (sum(count(*)) OVER prefix)::BIGINT AS row_count,
       count(DISTINCT geolocation_city) AS spellings
FROM folded
WHERE city <> ''
GROUP BY 1, 2, 3
WINDOW prefix AS (PARTITION BY geolocation_zip_code_prefix)
QUALIFY row_number() OVER (prefix ORDER BY votes DESC, city, state) = 1
