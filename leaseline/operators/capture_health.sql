-- Captures per kind and UTC day with time-outs and HTTP status classes.
WITH c AS (
    SELECT DISTINCT snapshot_id, kind, fetched_at, status, timed_out FROM snapshots
)
SELECT kind,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS captures,
       count(*) FILTER (WHERE timed_out) AS timed_out,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status <> 429) AS client_errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE NOT timed_out AND status IS NULL) AS no_status
FROM c
GROUP BY ALL
