-- Rows written per store table: every input row, repeats included.
SELECT 'address' AS table_name, count(*) AS rows_written FROM address
UNION ALL SELECT 'address_history', count(*) FROM address_history
UNION ALL SELECT 'listing', count(*) FROM listing
UNION ALL SELECT 'listing_history', count(*) FROM listing_history
