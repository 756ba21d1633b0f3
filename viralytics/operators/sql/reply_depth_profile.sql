-- Comments, mean score and controversial share by depth in the reply tree.
WITH RECURSIVE tree AS (
  SELECT comment_key, comment_id, link_id, 1 AS depth, [comment_key] AS path FROM comment_parents WHERE parent_key IS NULL
  UNION ALL
  SELECT c.comment_key, c.comment_id, c.link_id, t.depth + 1, list_append(t.path, c.comment_key)
  FROM comment_parents c JOIN tree t ON c.parent_key = t.comment_key
    AND regexp_replace(c.link_id, '^t3_', '') = regexp_replace(t.link_id, '^t3_', '')
), newest AS (
  SELECT id, max(score) AS score, max(controversiality) AS marked FROM (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS r FROM comments
  ) WHERE r = 1 GROUP BY id
)
SELECT depth, count(*) AS comments, avg(score) AS avg_score, avg(marked) AS controversial_share
FROM tree LEFT JOIN newest ON comment_id = id GROUP BY depth
