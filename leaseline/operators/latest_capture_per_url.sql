-- Per URL: captures, timed-out captures and the newest capture that did not time out.
WITH caps AS (
    SELECT DISTINCT snapshot_id, kind, url, fetched_at, timed_out FROM snapshots
), newest AS (
    SELECT url, snapshot_id, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM caps WHERE NOT timed_out
)
SELECT c.url, max(c.kind) AS kind, count(*) AS captures,
       count(*) FILTER (WHERE c.timed_out) AS timed_out_captures,
       any_value(n.snapshot_id) AS latest_snapshot_id, any_value(n.fetched_at) AS latest_fetched_at
FROM caps c LEFT JOIN newest n ON n.url = c.url AND n.rn = 1
GROUP BY c.url
