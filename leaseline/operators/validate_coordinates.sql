-- Blank coordinate pairs outside the national box; pairs with a null stay as stored.
SELECT address_id,
       CASE WHEN latitude IS NULL OR longitude IS NULL
                 OR (latitude BETWEEN -45 AND -10 AND longitude BETWEEN 110 AND 155)
            THEN latitude END AS latitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL
                 OR (latitude BETWEEN -45 AND -10 AND longitude BETWEEN 110 AND 155)
            THEN longitude END AS longitude
FROM address
