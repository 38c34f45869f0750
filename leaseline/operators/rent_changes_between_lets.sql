-- Each listing's first price against the last price of its dwelling's let before it.
WITH lets AS (
    SELECT listing_id, address, min(valid_from) AS started_at,
           CASE WHEN count(*) = count(valid_until) THEN max(valid_until) END AS ended_at,
           first(price ORDER BY valid_from, price) AS first_price,
           first(price ORDER BY valid_from DESC, price) AS last_price
    FROM listing_history JOIN listing USING (listing_id) JOIN address USING (address_id)
    GROUP BY listing_id, address
)
SELECT n.listing_id, n.address, p.listing_id AS previous_listing_id, p.ended_at, n.started_at,
       p.last_price AS previous_price, n.first_price AS price,
       CAST(n.first_price AS BIGINT) - p.last_price AS change
FROM lets n JOIN lets p
  ON p.address = n.address AND p.listing_id <> n.listing_id AND p.ended_at <= n.started_at
QUALIFY row_number() OVER (PARTITION BY n.listing_id ORDER BY p.ended_at DESC, p.listing_id DESC) = 1
