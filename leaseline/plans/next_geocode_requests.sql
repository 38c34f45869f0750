-- Unanswered geocoder keys in the order of asking, with the time that the geocoder's limits allow.
WITH captures AS (
    SELECT DISTINCT ON (snapshot_id) snapshot_id, fetched_at, status,
           nullif(regexp_extract(url, '[?&]q=([^&#]*)', 0), '') IS NOT NULL AS has_key,
           regexp_extract(url, '[?&]q=([^&#]*)', 1) AS geocode_key,
           coalesce(timed_out OR status IN (429, 502, 503), false) AS no_answer
    FROM snapshots WHERE kind = 'geocode'
), keys AS (
    SELECT DISTINCT CASE WHEN strpos(address, '/') > 0 THEN substr(address, strpos(address, '/') + 1)
                WHEN regexp_matches(address, '^[0-9]+ [0-9]') THEN regexp_replace(address, '^[0-9]+ ', '')
                ELSE address END AS geocode_key
    FROM address WHERE latitude IS NULL
), waiting AS (
    SELECT k.geocode_key, count(c.snapshot_id) AS attempts
    FROM keys k LEFT JOIN captures c ON c.has_key AND c.geocode_key = k.geocode_key
    WHERE k.geocode_key NOT IN (SELECT geocode_key FROM geocode_failures WHERE geocode_key IS NOT NULL)
    GROUP BY k.geocode_key
    HAVING coalesce(bool_and(c.no_answer), true)
), newest AS (
    SELECT fetched_at AS now, status FROM captures ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
), limits AS (
    SELECT max(fetched_at) + INTERVAL 12 HOUR AS limit_end FROM captures WHERE status = 429
), clock AS (
    SELECT limit_end,
           now + CASE WHEN status IN (502, 503) THEN INTERVAL 5 SECOND
                      WHEN now < limit_end THEN INTERVAL 1500 MILLISECOND
                      ELSE INTERVAL 0 SECOND END AS start
    FROM newest, limits
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY attempts = 0, geocode_key) AS position FROM waiting
)
SELECT geocode_key, 'https://geocode.example/search?q=' || geocode_key AS url, attempts, position,
       CASE WHEN limit_end IS NULL THEN start
            ELSE least(start + to_milliseconds((position - 1) * 1500), greatest(limit_end, start)) END AS ask_at
FROM ranked LEFT JOIN clock ON true
