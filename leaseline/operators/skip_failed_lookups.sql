-- Null-latitude addresses whose geocoder key is not in the failure cache.
WITH keyed AS (
    SELECT address_id,
           CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
                WHEN regexp_matches(address, '^[0-9]+ [0-9]') THEN regexp_replace(address, '^[0-9]+ ', '')
                ELSE address END AS geocode_key
    FROM address
    WHERE latitude IS NULL
)
SELECT address_id, geocode_key
FROM keyed
WHERE geocode_key NOT IN (SELECT geocode_key FROM geocode_failures WHERE geocode_key IS NOT NULL)
