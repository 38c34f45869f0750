-- Null coordinates filled from the newest matching map capture, validated; others kept.
WITH maps AS (
    SELECT DISTINCT snapshot_id, fetched_at, url, final_url, timed_out FROM snapshots WHERE kind = 'map'
), coords AS (
    SELECT snapshot_id, fetched_at,
           CASE WHEN strpos(url, '/place/') > 0 THEN substr(url, strpos(url, '/place/') + 7) END AS geocode_key,
           CASE WHEN good THEN TRY_CAST(regexp_extract(final_url, '(-\d{2}\.\d+),(\d{3}\.\d+)', 1) AS DOUBLE) END AS lat,
           CASE WHEN good THEN TRY_CAST(regexp_extract(final_url, '(-\d{2}\.\d+),(\d{3}\.\d+)', 2) AS DOUBLE) END AS lon
    FROM (
        SELECT *, NOT timed_out AND regexp_matches(final_url, '^.+-\d{2}\.\d+,\d{3}\.\d+.+$')
                  AND strpos(final_url, 'place//') = 0 AS good
        FROM maps
    )
), newest AS (
    SELECT geocode_key, lat, lon
    FROM (
        SELECT *, row_number() OVER (PARTITION BY geocode_key ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
        FROM coords
    ) WHERE rn = 1
), keyed AS (
    SELECT *, replace(CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
                           ELSE address END, ' ', '+') AS map_key
    FROM address
)
SELECT k.address_id, k.address,
       CASE WHEN k.latitude IS NULL AND n.geocode_key IS NOT NULL
            THEN CASE WHEN (n.lat IS NULL OR n.lon IS NULL OR (n.lat BETWEEN -45 AND -10 AND n.lon BETWEEN 110 AND 155)) THEN n.lat END ELSE k.latitude END AS latitude,
       CASE WHEN k.latitude IS NULL AND n.geocode_key IS NOT NULL
            THEN CASE WHEN (n.lat IS NULL OR n.lon IS NULL OR (n.lat BETWEEN -45 AND -10 AND n.lon BETWEEN 110 AND 155)) THEN n.lon END ELSE k.longitude END AS longitude
FROM keyed k LEFT JOIN newest n ON n.geocode_key = k.map_key
