-- Primary-key, foreign-key and not-null violations per table and rule.
SELECT 'address' AS table_name, 'primary_key' AS rule,
       (SELECT count(*) FROM address) - (SELECT count(*) FROM (SELECT DISTINCT address_id FROM address)) AS violations
UNION ALL SELECT 'address_history', 'primary_key',
       (SELECT count(*) FROM address_history) - (SELECT count(*) FROM (SELECT DISTINCT address_id, valid_from FROM address_history))
UNION ALL SELECT 'listing', 'primary_key',
       (SELECT count(*) FROM listing) - (SELECT count(*) FROM (SELECT DISTINCT listing_id FROM listing))
UNION ALL SELECT 'listing_history', 'primary_key',
       (SELECT count(*) FROM listing_history) - (SELECT count(*) FROM (SELECT DISTINCT listing_id, valid_from FROM listing_history))
UNION ALL SELECT 'address_history', 'foreign_key',
       (SELECT count(*) FROM address_history h WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.address_id = h.address_id))
UNION ALL SELECT 'listing', 'foreign_key',
       (SELECT count(*) FROM listing l WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.address_id = l.address_id))
UNION ALL SELECT 'listing_history', 'foreign_key',
       (SELECT count(*) FROM listing_history h WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.listing_id = h.listing_id))
UNION ALL SELECT 'address', 'not_null:address_id', (SELECT count(*) FROM address WHERE address_id IS NULL)
UNION ALL SELECT 'address', 'not_null:address', (SELECT count(*) FROM address WHERE address IS NULL)
UNION ALL SELECT 'address_history', 'not_null:beds', (SELECT count(*) FROM address_history WHERE beds IS NULL)
UNION ALL SELECT 'address_history', 'not_null:baths', (SELECT count(*) FROM address_history WHERE baths IS NULL)
UNION ALL SELECT 'address_history', 'not_null:cars', (SELECT count(*) FROM address_history WHERE cars IS NULL)
UNION ALL SELECT 'address_history', 'not_null:address_id', (SELECT count(*) FROM address_history WHERE address_id IS NULL)
UNION ALL SELECT 'address_history', 'not_null:valid_from', (SELECT count(*) FROM address_history WHERE valid_from IS NULL)
UNION ALL SELECT 'listing', 'not_null:listing_id', (SELECT count(*) FROM listing WHERE listing_id IS NULL)
UNION ALL SELECT 'listing', 'not_null:address_id', (SELECT count(*) FROM listing WHERE address_id IS NULL)
UNION ALL SELECT 'listing_history', 'not_null:listing_id', (SELECT count(*) FROM listing_history WHERE listing_id IS NULL)
UNION ALL SELECT 'listing_history', 'not_null:price', (SELECT count(*) FROM listing_history WHERE price IS NULL)
UNION ALL SELECT 'listing_history', 'not_null:valid_from', (SELECT count(*) FROM listing_history WHERE valid_from IS NULL)
