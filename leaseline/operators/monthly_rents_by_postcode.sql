-- Median rent per month, postcode and bed class over the stored price history.
WITH newest AS (
    SELECT greatest(max(valid_from), max(valid_until)) AS t FROM listing_history
), spells AS (
    SELECT DISTINCT listing_id, price, valid_from,
           date_trunc('month', valid_from) AS first_month,
           date_trunc('month', coalesce(valid_until - INTERVAL 1 MICROSECOND, t)) AS last_month
    FROM listing_history, newest
    WHERE valid_until IS NULL OR valid_until > valid_from
), months AS (
    SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month FROM spells
), rents AS (
    SELECT listing_id, month, price FROM months
    QUALIFY row_number() OVER (PARTITION BY listing_id, month ORDER BY valid_from DESC, price) = 1
), beds AS (
    SELECT address_id, beds FROM address_history
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY valid_from DESC, beds DESC) = 1
)
SELECT CAST(month AS DATE) AS month,
       nullif(regexp_extract(rtrim(address, ' '), '[0-9]{4}$'), '') AS postcode,
       CASE WHEN beds >= 5 THEN '5-any' ELSE CAST(beds AS VARCHAR) END AS bed_class,
       count(*) AS listings, median(price) AS median_rent
FROM rents JOIN listing USING (listing_id) JOIN address USING (address_id) JOIN beds USING (address_id)
GROUP BY ALL
