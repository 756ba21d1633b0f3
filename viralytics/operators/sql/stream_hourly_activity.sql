-- Distinct new posts and comments per UTC hour (snapshots of an id share its creation time).
WITH e AS (
  SELECT 'post' AS kind, id, min(created_utc) AS created_utc FROM submissions
  WHERE id IS NOT NULL AND created_utc IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'comment', id, min(created_utc) FROM comments
  WHERE id IS NOT NULL AND created_utc IS NOT NULL GROUP BY id
)
SELECT date_trunc('hour', make_timestamp(created_utc * 1000000)) AS window_start, kind, count(*) AS events
FROM e GROUP BY ALL
