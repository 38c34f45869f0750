-- Complete addresses have a digit, more text, then a four-digit postcode at the end.
SELECT address_id, address, regexp_matches(address, '\d.+\d{4}$') AS is_complete
FROM address
