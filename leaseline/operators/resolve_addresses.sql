-- Exact-text address ids: the lowest stored id, else the first 15 hex digits of the MD5.
WITH texts AS (
    SELECT DISTINCT address FROM observations WHERE address IS NOT NULL
), stored AS (
    SELECT address, min(address_id) AS address_id FROM address GROUP BY address
)
SELECT t.address,
       coalesce(s.address_id, ('0x' || substr(md5(t.address), 1, 15))::BIGINT) AS address_id,
       s.address_id IS NULL AS is_new
FROM texts t LEFT JOIN stored s ON s.address = t.address
