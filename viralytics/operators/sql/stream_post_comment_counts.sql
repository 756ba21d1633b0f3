-- Distinct comments and latest comment time per post.
WITH d AS (
  SELECT DISTINCT CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS post_id, id, created_utc
  FROM comments WHERE link_id IS NOT NULL AND id IS NOT NULL
)
SELECT post_id, count(DISTINCT id) AS comments, max(created_utc) AS last_comment_utc FROM d GROUP BY post_id
