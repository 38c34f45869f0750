-- Addresses without coordinates that have a listing seen in the observation feed.
SELECT address_id, address
FROM address
WHERE latitude IS NULL
  AND address_id IN (
      SELECT address_id FROM listing
      WHERE listing_id IN (SELECT listing_id FROM observations))
