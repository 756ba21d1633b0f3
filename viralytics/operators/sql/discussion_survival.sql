-- Kaplan-Meier estimate of the hours that discussions last, for viral and average posts.
WITH p AS (
  SELECT id, min(created_utc) AS first, coalesce(bool_or(score >= 1000 OR num_comments >= 100), false) AS viral
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL GROUP BY id
), c AS (SELECT link_id, max(created_utc) AS last FROM comments GROUP BY link_id
), d AS (
  SELECT viral, CAST(greatest(floor((last - first) / 3600), 0) AS BIGINT) AS hours,
         (SELECT max(created_utc) FROM comments) - last >= 604800 AS over
  FROM p JOIN c ON link_id = 't3_' || id
), n AS (
  SELECT viral, hours, count(*) FILTER (over) AS ended, count(*) FILTER (NOT over) AS still_open FROM d GROUP BY ALL
), r AS (
  SELECT *, CAST(sum(ended + still_open) OVER (PARTITION BY viral ORDER BY hours DESC) AS BIGINT) AS at_risk FROM n
)
SELECT viral, hours, at_risk, ended, still_open,
       product(1 - ended / at_risk) OVER (PARTITION BY viral ORDER BY hours) AS survival FROM r
