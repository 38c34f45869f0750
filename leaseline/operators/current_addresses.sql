-- Newest room-count version per stored address; ties prefer larger counts.
SELECT a.address_id, a.address, v.beds, v.baths, v.cars
FROM address a
JOIN (
    SELECT address_id, beds, baths, cars,
           row_number() OVER (
               PARTITION BY address_id
               ORDER BY valid_from DESC, beds DESC NULLS LAST, baths DESC NULLS LAST,
                        cars DESC NULLS LAST) AS rn
    FROM address_history
) v ON v.address_id = a.address_id AND v.rn = 1
