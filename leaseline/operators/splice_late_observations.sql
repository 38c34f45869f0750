-- Price spells from the states of stored spells and observations of any age, in time order.
WITH lasting AS (
    SELECT listing_id, price, valid_from, valid_until,
           row_number() OVER (PARTITION BY listing_id, valid_from
                              ORDER BY price, coalesce(valid_until, 'infinity'::TIMESTAMPTZ) DESC) AS rank
    FROM listing_history
    WHERE valid_until IS NULL OR valid_until > valid_from
), spells AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS next_from
    FROM lasting WHERE rank = 1
), points AS (
    SELECT listing_id, valid_from AS moment, NULL::BIGINT AS seq, price AS state FROM spells
    UNION ALL
    SELECT listing_id, valid_until, NULL, NULL FROM spells
    WHERE valid_until IS NOT NULL AND (next_from IS NULL OR next_from > valid_until)
    UNION ALL
    SELECT listing_id, observed_at, seq, CASE WHEN available THEN price END FROM observations
    WHERE reject_reason IS NULL AND NOT (available AND price IS NULL)
), states AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY listing_id, moment ORDER BY seq DESC NULLS LAST, state NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY moment)
)
SELECT listing_id, state AS price, moment AS valid_from, next_at AS valid_until
FROM (SELECT *, lead(moment) OVER (PARTITION BY listing_id ORDER BY moment) AS next_at FROM changes)
WHERE state IS NOT NULL
