-- Rows removed per table when incomplete addresses are deleted with their listings.
WITH chosen AS (
    SELECT DISTINCT address_id FROM address WHERE NOT regexp_matches(address, '\d.+\d{4}$')
), gone AS (
    SELECT DISTINCT listing_id FROM listing WHERE address_id IN (SELECT address_id FROM chosen)
)
SELECT 'address' AS table_name, (SELECT count(*) FROM address WHERE address_id IN (SELECT address_id FROM chosen)) AS rows_deleted
UNION ALL SELECT 'address_history', (SELECT count(*) FROM address_history WHERE address_id IN (SELECT address_id FROM chosen))
UNION ALL SELECT 'listing', (SELECT count(*) FROM listing WHERE address_id IN (SELECT address_id FROM chosen))
UNION ALL SELECT 'listing_history', (SELECT count(*) FROM listing_history WHERE listing_id IN (SELECT listing_id FROM gone))
