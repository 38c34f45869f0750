-- Addresses whose exact text is stored under several ids, with the lowest id.
WITH shared AS (
    SELECT address, min(address_id) AS canonical_id
    FROM address GROUP BY address HAVING count(DISTINCT address_id) > 1
)
SELECT a.address_id, a.address, s.canonical_id
FROM address a JOIN shared s ON s.address = a.address
