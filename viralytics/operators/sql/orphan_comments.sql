-- Comments whose post id matches no post.
WITH c AS (
  SELECT id AS comment_id, link_id,
         CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS post_id
  FROM comments
)
SELECT comment_id, link_id, post_id FROM c
WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM submissions WHERE id IS NOT NULL)
