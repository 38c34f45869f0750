-- Each available listing's price against the median of the ten nearest similar listings.
WITH spells AS (
    SELECT listing_id, price, valid_until FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY valid_from DESC, valid_until IS NULL DESC, price) = 1
), versions AS (
    SELECT address_id, max(beds) AS beds FROM address_history
    WHERE (address_id, valid_from) IN (SELECT (address_id, max(valid_from)) FROM address_history GROUP BY address_id)
    GROUP BY address_id
), placed AS (
    SELECT listing_id, address, price, radians(latitude) AS lat, radians(longitude) AS lon,
           CASE WHEN beds >= 5 THEN '5-any' ELSE CAST(beds AS VARCHAR) END AS bed_class
    FROM spells JOIN listing USING (listing_id) JOIN address USING (address_id) JOIN versions USING (address_id)
    WHERE valid_until IS NULL AND latitude BETWEEN -45 AND -10 AND longitude BETWEEN 110 AND 155
), pairs AS (
    SELECT a.listing_id, b.listing_id AS other_id, b.price,
           2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2
                                + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2)) AS km
    FROM placed a JOIN placed b ON a.bed_class = b.bed_class AND a.address <> b.address
), near AS (
    SELECT * FROM pairs WHERE km <= 5
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY km, other_id) <= 10
)
SELECT p.listing_id, p.bed_class, p.price, count(n.other_id) AS comparables,
       median(n.price) AS median_rent, p.price - median(n.price) AS difference
FROM placed p LEFT JOIN near n USING (listing_id)
GROUP BY p.listing_id, p.bed_class, p.price
