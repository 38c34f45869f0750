-- Suburbs of stored addresses whose location page was never captured.
WITH names AS (
    SELECT lower(regexp_replace(trim(regexp_replace(regexp_extract(address, ',([^,]*)$', 1), '[ \x{00A0}\x{202F}]+', ' ', 'g')),
                                ' [0-9]{4}$', '')) AS name
    FROM address
)
SELECT replace(name, ' ', '-') AS location,
       'https://www.rentals.example/rent/' || replace(name, ' ', '-') || '/?excludedeposittaken=1&page=1&ssubs=0' AS url,
       count(*) AS addresses
FROM names
WHERE regexp_matches(name, '[^ ] (nsw|vic|qld|sa|wa|tas|nt|act)$')
  AND replace(name, ' ', '-') NOT IN (
      SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/rent/([^/?#]+)/([?#]|$)', 1)
      FROM snapshots WHERE kind = 'search' AND NOT timed_out)
GROUP BY name
