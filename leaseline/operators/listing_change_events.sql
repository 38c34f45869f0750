-- listed, price_changed, delisted and relisted events from the whole feed.
WITH r AS (
    SELECT * FROM observations
    WHERE reject_reason IS NULL AND NOT (available AND price IS NULL)
), d AS (
    SELECT listing_id, observed_at, max(seq) AS seq FROM r GROUP BY listing_id, observed_at
), s AS (
    SELECT DISTINCT r.listing_id, r.observed_at, r.seq,
           CASE WHEN r.available THEN r.price END AS state
    FROM r JOIN d ON d.listing_id = r.listing_id AND d.observed_at = r.observed_at AND d.seq = r.seq
), p AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN NULL ELSE lag(state) OVER w END AS prev_state
    FROM s
    WINDOW w AS (PARTITION BY listing_id ORDER BY observed_at, seq)
), ch AS (
    SELECT * FROM p WHERE state IS DISTINCT FROM prev_state
)
SELECT listing_id, observed_at AS event_time,
       CASE WHEN state IS NOT NULL AND prev_state IS NULL
                 AND row_number() OVER (PARTITION BY listing_id ORDER BY observed_at, seq) = 1 THEN 'listed'
            WHEN state IS NOT NULL AND prev_state IS NULL THEN 'relisted'
            WHEN state IS NULL THEN 'delisted'
            ELSE 'price_changed' END AS event,
       state AS price
FROM ch
