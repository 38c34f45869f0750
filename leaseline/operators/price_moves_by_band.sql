-- Price changes of live listings per band and week.
WITH usable AS (
    SELECT DISTINCT listing_id, observed_at, seq, CASE WHEN available THEN price END AS state, beds
    FROM observations
    WHERE reject_reason IS NULL AND NOT (available AND price IS NULL)
    QUALIFY rank() OVER (PARTITION BY listing_id, observed_at ORDER BY seq DESC) = 1
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY listing_id ORDER BY observed_at) AS old_price FROM usable
), moves AS (
    SELECT listing_id, beds, old_price, CAST(state AS BIGINT) - old_price AS change,
           CAST(date_trunc('week', observed_at) AS DATE) AS week_start
    FROM steps WHERE state <> old_price
)
SELECT bed_class, lower_price, upper_price, week_start,
       count(DISTINCT listing_id) AS changed_listings,
       count(*) FILTER (change > 0) AS rises, count(*) FILTER (change < 0) AS falls,
       avg(change) AS mean_change
FROM moves JOIN (SELECT DISTINCT * FROM bands) b
  ON old_price > lower_price AND old_price < upper_price
 AND ((bed_class = '5-any' AND beds >= 5) OR TRY_CAST(bed_class AS INTEGER) = beds)
GROUP BY ALL
