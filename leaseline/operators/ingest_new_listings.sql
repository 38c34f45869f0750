-- New listings from their first priced, unrejected observation, with the first address that any such one shows.
WITH fresh AS (
    SELECT * FROM observations
    WHERE listing_id NOT IN (SELECT listing_id FROM listing)
      AND price IS NOT NULL AND reject_reason IS NULL
), firsts AS (
    SELECT listing_id,
           arg_min(price, (observed_at, seq)) AS price,
           min(observed_at) AS observed_at,
           arg_min(address, (observed_at, seq)) FILTER (WHERE address IS NOT NULL) AS address
    FROM fresh GROUP BY listing_id
), stored AS (
    SELECT address, min(address_id) AS address_id FROM address GROUP BY address
)
SELECT f.listing_id,
       CASE WHEN f.address IS NOT NULL
            THEN coalesce(s.address_id, ('0x' || substr(md5(f.address), 1, 15))::BIGINT) END AS address_id,
       f.address, f.price, f.observed_at AS valid_from,
       CASE WHEN f.address IS NOT NULL THEN s.address_id IS NULL END AS new_address
FROM firsts f LEFT JOIN stored s ON s.address = f.address
