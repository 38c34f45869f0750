-- Stored spells (newest open one closed at the first change) plus spells from later observations.
WITH summary AS (
    SELECT listing_id, cutoff, newest_from, newest_open,
           CASE WHEN newest_open THEN newest_price END AS start_state
    FROM (
        SELECT listing_id,
               max(greatest(valid_from, valid_until)) OVER (PARTITION BY listing_id) AS cutoff,
               valid_from AS newest_from, valid_until IS NULL AS newest_open, price AS newest_price,
               row_number() OVER (PARTITION BY listing_id
                                  ORDER BY valid_from DESC, (valid_until IS NULL) DESC,
                                           price DESC NULLS LAST) AS rn
        FROM listing_history
    ) WHERE rn = 1
), r AS (
    SELECT * FROM observations
    WHERE reject_reason IS NULL AND NOT (available AND price IS NULL)
), d AS (
    SELECT listing_id, observed_at, max(seq) AS seq FROM r GROUP BY listing_id, observed_at
), s AS (
    SELECT DISTINCT r.listing_id, r.observed_at, r.seq,
           CASE WHEN r.available THEN r.price END AS state, m.start_state
    FROM r
    JOIN d ON d.listing_id = r.listing_id AND d.observed_at = r.observed_at AND d.seq = r.seq
    LEFT JOIN summary m ON m.listing_id = r.listing_id
    WHERE m.cutoff IS NULL OR r.observed_at > m.cutoff
), p AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN start_state ELSE lag(state) OVER w END AS prev_state
    FROM s
    WINDOW w AS (PARTITION BY listing_id ORDER BY observed_at, seq)
), ch AS (
    SELECT * FROM p WHERE state IS DISTINCT FROM prev_state
), first_change AS (
    SELECT listing_id, min(observed_at) AS first_change FROM ch GROUP BY listing_id
)
SELECT h.listing_id, h.price, h.valid_from,
       CASE WHEN h.valid_until IS NULL AND m.newest_open AND h.valid_from = m.newest_from
                 AND f.first_change IS NOT NULL
            THEN f.first_change ELSE h.valid_until END AS valid_until
FROM listing_history h
LEFT JOIN summary m ON m.listing_id = h.listing_id
LEFT JOIN first_change f ON f.listing_id = h.listing_id
UNION ALL
SELECT listing_id, price, valid_from, valid_until
FROM (
    SELECT listing_id, state AS price, observed_at AS valid_from,
           lead(observed_at) OVER (PARTITION BY listing_id ORDER BY observed_at, seq) AS valid_until
    FROM ch
)
WHERE price IS NOT NULL
