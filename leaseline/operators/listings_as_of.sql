-- Listings on the market at 2026-01-15 00:00 UTC with price and room counts then.
WITH spells AS (
    SELECT listing_id, price,
           row_number() OVER (PARTITION BY listing_id
                              ORDER BY valid_from DESC, price DESC NULLS LAST) AS rn
    FROM listing_history
    WHERE valid_from <= TIMESTAMPTZ '2026-01-15 00:00:00+00'
      AND (valid_until IS NULL OR TIMESTAMPTZ '2026-01-15 00:00:00+00' < valid_until)
), versions AS (
    SELECT address_id, beds, baths, cars,
           row_number() OVER (PARTITION BY address_id
                              ORDER BY valid_from DESC, beds DESC NULLS LAST,
                                       baths DESC NULLS LAST, cars DESC NULLS LAST) AS rn
    FROM address_history
    WHERE valid_from <= TIMESTAMPTZ '2026-01-15 00:00:00+00'
)
SELECT l.listing_id, l.address_id, s.price, v.beds, v.baths, v.cars
FROM listing l
JOIN spells s ON s.listing_id = l.listing_id AND s.rn = 1
LEFT JOIN versions v ON v.address_id = l.address_id AND v.rn = 1
