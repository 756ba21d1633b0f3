-- Runs of comments on a post with gaps of at most half an hour, with five comments or more.
WITH c AS (
  SELECT regexp_replace(link_id, '^t3_', '') AS post_id, id, created_utc FROM comments
), g AS (
  SELECT *, CASE WHEN created_utc - lag(created_utc) OVER (PARTITION BY post_id ORDER BY created_utc) <= 1800
                 THEN 0 ELSE 1 END AS starts FROM c
), b AS (
  SELECT *, sum(starts) OVER (PARTITION BY post_id ORDER BY created_utc ROWS UNBOUNDED PRECEDING) AS burst FROM g
)
SELECT post_id, min(created_utc) AS burst_start_utc, max(created_utc) AS burst_end_utc, count(DISTINCT id) AS comments
FROM b GROUP BY post_id, burst HAVING count(DISTINCT id) >= 5
