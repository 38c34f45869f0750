-- Which of price, beds, baths and cars each usable observation changes.
WITH u AS (
    SELECT DISTINCT * FROM observations
    WHERE available AND price IS NOT NULL AND reject_reason IS NULL
), cl AS (
    SELECT l.listing_id, l.address_id, h.price
    FROM listing l
    JOIN (
        SELECT listing_id, price,
               row_number() OVER (
                   PARTITION BY listing_id
                   ORDER BY valid_from DESC, (valid_until IS NULL) DESC,
                            valid_until DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM listing_history
    ) h ON h.listing_id = l.listing_id AND h.rn = 1
), ca AS (
    SELECT a.address_id, v.beds, v.baths, v.cars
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
SELECT u.seq, u.listing_id,
       u.price IS DISTINCT FROM cl.price AS price_changed,
       u.beds IS DISTINCT FROM ca.beds AS beds_changed,
       u.baths IS DISTINCT FROM ca.baths AS baths_changed,
       u.cars IS DISTINCT FROM ca.cars AS cars_changed
FROM u
JOIN cl ON cl.listing_id = u.listing_id
JOIN ca ON ca.address_id = cl.address_id
