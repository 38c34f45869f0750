-- The stored band cache, unchanged.
SELECT bed_class, lower_price, upper_price FROM bands
