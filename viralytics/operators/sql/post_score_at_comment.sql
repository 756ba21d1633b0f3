-- The latest snapshot of the post that is no younger than the comment.
WITH s AS (
  SELECT id, retrieved_on, max(score) AS score, max(num_comments) AS n FROM submissions
  WHERE retrieved_on IS NOT NULL GROUP BY id, retrieved_on
), c AS (
  SELECT DISTINCT id AS comment_id, regexp_replace(link_id, '^t3_', '') AS post_id, created_utc FROM comments
)
SELECT comment_id, post_id, created_utc, s.retrieved_on AS snapshot_utc, s.score AS post_score, s.n AS post_comments
FROM c ASOF LEFT JOIN s ON c.post_id = s.id AND c.created_utc >= s.retrieved_on
