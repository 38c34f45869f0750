-- Per listing: spells, first listing, days on the market (open spells up to the newest
-- stored timestamp), price changes (a spell starting when the previous ended) and relistings.
WITH s AS (
    SELECT DISTINCT * FROM listing_history
), t AS (
    SELECT max(greatest(valid_from, valid_until)) AS as_of FROM s
), p AS (
    SELECT s.*,
           lag(valid_until) OVER w AS prev_end,
           row_number() OVER w AS rn,
           greatest(epoch_us(coalesce(s.valid_until, t.as_of)) - epoch_us(s.valid_from), 0) / 1e6 AS secs
    FROM s, t
    WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from, valid_until NULLS FIRST, price NULLS FIRST)
)
SELECT listing_id,
       count(*) AS spells,
       min(valid_from) AS first_listed,
       bool_or(valid_until IS NULL) AS live,
       round(sum(secs) / 86400.0, 3) AS days_on_market,
       count(*) FILTER (WHERE rn > 1 AND prev_end = valid_from) AS price_changes,
       count(*) FILTER (WHERE rn > 1 AND prev_end < valid_from) AS relistings
FROM p
GROUP BY listing_id
