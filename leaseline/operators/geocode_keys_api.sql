-- Geocoder key: text after the first '/', else without a leading unit number.
SELECT address_id,
       CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
            WHEN regexp_matches(address, '^[0-9]+ [0-9]') THEN regexp_replace(address, '^[0-9]+ ', '')
            ELSE address END AS geocode_key
FROM address
