-- Stored versions plus a version whenever later observations change the rooms.
WITH summary AS (
    SELECT address_id, cutoff, beds AS sb, baths AS sba, cars AS sc
    FROM (
        SELECT address_id, beds, baths, cars,
               max(valid_from) OVER (PARTITION BY address_id) AS cutoff,
               row_number() OVER (PARTITION BY address_id
                                  ORDER BY valid_from DESC, beds DESC NULLS LAST,
                                           baths DESC NULLS LAST, cars DESC NULLS LAST) AS rn
        FROM address_history
    ) WHERE rn = 1
), u AS (
    SELECT o.*, l.address_id
    FROM observations o JOIN listing l ON l.listing_id = o.listing_id
    WHERE o.available AND o.price IS NOT NULL AND o.reject_reason IS NULL
), d AS (
    SELECT address_id, observed_at, max(seq) AS seq FROM u GROUP BY address_id, observed_at
), s AS (
    SELECT DISTINCT u.address_id, u.observed_at, u.seq, u.beds, u.baths, u.cars
    FROM u JOIN d ON d.address_id = u.address_id AND d.observed_at = u.observed_at AND d.seq = u.seq
), t AS (
    SELECT s.*, m.cutoff, m.sb, m.sba, m.sc
    FROM s LEFT JOIN summary m ON m.address_id = s.address_id
    WHERE m.cutoff IS NULL OR s.observed_at > m.cutoff
), p AS (
    SELECT *, row_number() OVER w AS rn,
           lag(beds) OVER w AS pb, lag(baths) OVER w AS pba, lag(cars) OVER w AS pc
    FROM t
    WINDOW w AS (PARTITION BY address_id ORDER BY observed_at, seq)
)
SELECT address_id, beds, baths, cars, valid_from FROM address_history
UNION ALL
SELECT address_id, beds, baths, cars, observed_at AS valid_from
FROM p
WHERE (rn = 1 AND (cutoff IS NULL OR beds IS DISTINCT FROM sb OR baths IS DISTINCT FROM sba
                   OR cars IS DISTINCT FROM sc))
   OR (rn > 1 AND (beds IS DISTINCT FROM pb OR baths IS DISTINCT FROM pba OR cars IS DISTINCT FROM pc))
