-- Current listings with their address's current rooms and stored coordinates.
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
), ca AS (
    SELECT a.address_id, a.address, a.latitude, a.longitude, v.beds, v.baths, v.cars
    FROM address a
    JOIN (
        SELECT address_id, beds, baths, cars,
               row_number() OVER (
                   PARTITION BY address_id
                   ORDER BY valid_from DESC, beds DESC NULLS LAST, baths DESC NULLS LAST,
                            cars DESC NULLS LAST) AS rn
        FROM address_history
    ) v ON v.address_id = a.address_id AND v.rn = 1
)
SELECT cl.listing_id, cl.address_id, ca.address, cl.price, cl.available,
       ca.beds, ca.baths, ca.cars, ca.latitude, ca.longitude
FROM cl JOIN ca ON ca.address_id = cl.address_id
