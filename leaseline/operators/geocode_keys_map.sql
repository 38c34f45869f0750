-- Map lookup key: text after the first '/', spaces as '+'.
SELECT address_id,
       replace(CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
                    ELSE address END, ' ', '+') AS geocode_key
FROM address
