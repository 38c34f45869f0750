-- Room-count versions rebuilt from the whole feed under each listing's stored address.
WITH u AS (
    SELECT o.*, l.address_id
    FROM observations o JOIN listing l ON l.listing_id = o.listing_id
    WHERE o.available AND o.price IS NOT NULL AND o.reject_reason IS NULL
), d AS (
    SELECT address_id, observed_at, max(seq) AS seq FROM u GROUP BY address_id, observed_at
), s AS (
    SELECT DISTINCT u.address_id, u.observed_at, u.seq, u.beds, u.baths, u.cars
    FROM u JOIN d ON d.address_id = u.address_id AND d.observed_at = u.observed_at AND d.seq = u.seq
), p AS (
    SELECT *, row_number() OVER w AS rn,
           lag(beds) OVER w AS pb, lag(baths) OVER w AS pba, lag(cars) OVER w AS pc
    FROM s
    WINDOW w AS (PARTITION BY address_id ORDER BY observed_at, seq)
)
SELECT address_id, beds, baths, cars, observed_at AS valid_from
FROM p
WHERE rn = 1 OR beds IS DISTINCT FROM pb OR baths IS DISTINCT FROM pba OR cars IS DISTINCT FROM pc
