-- Every (band, listing) pair with the listing strictly inside the band.
WITH cl AS (
    SELECT l.listing_id, l.address_id, h.price, h.valid_until IS NULL AS available
    FROM listing l
    JOIN (
        SELECT listing_id, price, valid_until,
               row_number() OVER (
                   PARTITION BY listing_id
                   ORDER BY valid_from DESC, (valid_until IS NULL) DESC,
                            valid_until DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM listing_history
    ) h ON h.listing_id = l.listing_id AND h.rn = 1
), cv AS (
    SELECT address_id, beds
    FROM (
        SELECT address_id, beds,
               row_number() OVER (
                   PARTITION BY address_id
                   ORDER BY valid_from DESC, beds DESC NULLS LAST, baths DESC NULLS LAST,
                            cars DESC NULLS LAST) AS rn
        FROM address_history
    ) WHERE rn = 1 AND address_id IN (SELECT address_id FROM address)
), avail AS (
    SELECT cl.listing_id, cl.address_id, cl.price, cv.beds
    FROM cl JOIN cv ON cv.address_id = cl.address_id
    WHERE cl.available
), usable AS (
    SELECT DISTINCT bed_class, lower_price, upper_price
    FROM bands
    WHERE bed_class <> '' AND lower_price IS NOT NULL AND upper_price IS NOT NULL
), assigned AS (
    SELECT b.bed_class, b.lower_price, b.upper_price, a.listing_id, a.price, a.beds
    FROM usable b
    JOIN avail a
      ON (CASE WHEN b.bed_class = '5-any' THEN a.beds >= 5
               ELSE a.beds = TRY_CAST(b.bed_class AS INTEGER) END)
     AND a.price > b.lower_price AND a.price < b.upper_price
)
SELECT * FROM assigned
