-- Newest spell per stored listing; ties prefer an open spell, then a later end, then a higher price.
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
