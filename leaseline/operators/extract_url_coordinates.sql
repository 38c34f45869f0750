-- Coordinates read from redirected map URLs, one row per map capture.
WITH maps AS (
    SELECT DISTINCT snapshot_id, fetched_at, url, final_url, timed_out FROM snapshots WHERE kind = 'map'
), ok AS (
    SELECT *, NOT timed_out AND regexp_matches(final_url, '^.+-\d{2}\.\d+,\d{3}\.\d+.+$')
              AND strpos(final_url, 'place//') = 0 AS good
    FROM maps
)
SELECT snapshot_id, fetched_at,
       CASE WHEN strpos(url, '/place/') > 0 THEN substr(url, strpos(url, '/place/') + 7) END AS geocode_key,
       CASE WHEN good THEN TRY_CAST(regexp_extract(final_url, '(-\d{2}\.\d+),(\d{3}\.\d+)', 1) AS DOUBLE) END AS latitude,
       CASE WHEN good THEN TRY_CAST(regexp_extract(final_url, '(-\d{2}\.\d+),(\d{3}\.\d+)', 2) AS DOUBLE) END AS longitude
FROM ok
