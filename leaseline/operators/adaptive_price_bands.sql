-- Top-down halving of [0, 50000) per bed class while a range holds more than 1000 listings.
WITH RECURSIVE cl AS (
    SELECT l.listing_id, l.address_id, h.price, h.valid_until IS NULL AS available
    FROM listing l
    JOIN (
        SELECT listing_id, price, valid_until,
               row_number() OVER (
                   PARTITION BY listing_id
                   ORDER BY valid_from DESC, (valid_until IS NULL) DESC,
                            valid_until DESC NULLS LAST, price DESC NULLS LAST) AS rn
        FROM listing_history
    ) h ON h.listing_id = l.listing_id AND h.rn = 1
), cv AS (
    SELECT address_id, beds
    FROM (
        SELECT address_id, beds,
               row_number() OVER (
                   PARTITION BY address_id
                   ORDER BY valid_from DESC, beds DESC NULLS LAST, baths DESC NULLS LAST,
                            cars DESC NULLS LAST) AS rn
        FROM address_history
    ) WHERE rn = 1 AND address_id IN (SELECT address_id FROM address)
), avail AS (
    SELECT cl.listing_id, cl.address_id, cl.price, cv.beds
    FROM cl JOIN cv ON cv.address_id = cl.address_id
    WHERE cl.available
), pop AS (
    SELECT CASE WHEN beds >= 5 THEN '5-any' ELSE CAST(beds AS VARCHAR) END AS bed_class, price
    FROM avail WHERE beds >= 0 AND price >= 0 AND price < 50000
), classes(bed_class) AS (
    VALUES ('0'), ('1'), ('2'), ('3'), ('4'), ('5-any')
), tree(bed_class, lo, hi) AS (
    SELECT bed_class, 0, 50000 FROM classes
    UNION ALL
    SELECT t.bed_class, c.lo, c.hi
    FROM tree t,
         LATERAL (VALUES (t.lo, (t.lo + t.hi) // 2), ((t.lo + t.hi) // 2, t.hi)) AS c(lo, hi)
    WHERE t.hi - t.lo > 1
      AND (SELECT count(*) FROM pop p
           WHERE p.bed_class = t.bed_class AND p.price >= t.lo AND p.price < t.hi) > 1000
), counted AS (
    SELECT t.bed_class, t.lo, t.hi,
           (SELECT count(*) FROM pop p
            WHERE p.bed_class = t.bed_class AND p.price >= t.lo AND p.price < t.hi) AS n
    FROM tree t
)
SELECT bed_class, lo::INTEGER AS lower_price, hi::INTEGER AS upper_price,
       n::BIGINT AS listing_count, n > 1000 AS overfull
FROM counted
WHERE NOT (n > 1000 AND hi - lo > 1)
