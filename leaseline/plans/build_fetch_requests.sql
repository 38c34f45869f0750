-- What an outside fetcher should capture next: band first pages, live listing pages,
-- and map lookups for addresses without coordinates.
WITH cl AS (
    SELECT l.listing_id, h.valid_until IS NULL AS available
    FROM listing l
    JOIN (
        SELECT listing_id, valid_until,
               row_number() OVER (
                   PARTITION BY listing_id
                   ORDER BY valid_from DESC, (valid_until IS NULL) DESC,
                            valid_until DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM listing_history
    ) h ON h.listing_id = l.listing_id AND h.rn = 1
)
SELECT DISTINCT * FROM (
    SELECT 'search' AS kind,
           coalesce(bed_class, '') || '|' || coalesce(CAST(lower_price AS VARCHAR), '') || '|'
               || coalesce(CAST(upper_price AS VARCHAR), '') AS key,
           'https://www.rentals.example/rent/?'
               || CASE WHEN lower_price IS NOT NULL AND upper_price IS NOT NULL
                       THEN 'price=' || CAST(lower_price AS VARCHAR) || '-' || CAST(upper_price AS VARCHAR) || '&'
                       ELSE '' END
               || CASE WHEN coalesce(bed_class, '') <> '' THEN 'bedrooms=' || bed_class || '&' ELSE '' END
               || 'page=1&excludedeposittaken=1&ssubs=0&sort=dateupdated-desc' AS url
    FROM bands
    UNION ALL
    SELECT 'detail', listing_id, 'https://www.rentals.example/' || listing_id FROM cl WHERE available
    UNION ALL
    SELECT 'map', CAST(address_id AS VARCHAR),
           'https://maps.example/place/'
               || replace(CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
                               ELSE address END, ' ', '+')
    FROM address WHERE latitude IS NULL
)
