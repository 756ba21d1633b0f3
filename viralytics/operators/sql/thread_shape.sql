-- Depth, width and mean distance between nodes of each post's reply tree.
WITH RECURSIVE tree AS (
  SELECT comment_key, comment_id, link_id, 1 AS depth, [comment_key] AS path FROM comment_parents WHERE parent_key IS NULL
  UNION ALL
  SELECT c.comment_key, c.comment_id, c.link_id, t.depth + 1, list_append(t.path, c.comment_key)
  FROM comment_parents c JOIN tree t ON c.parent_key = t.comment_key
    AND regexp_replace(c.link_id, '^t3_', '') = regexp_replace(t.link_id, '^t3_', '')
), sizes AS (
  SELECT node, count(*) AS s FROM (SELECT unnest(path) AS node FROM tree) GROUP BY node
), placed AS (
  SELECT regexp_replace(p.link_id, '^t3_', '') AS post_id, t.depth, s FROM comment_parents p
  LEFT JOIN tree t USING (comment_key) LEFT JOIN sizes ON node = p.comment_key
), widths AS (
  SELECT post_id, max(n) AS w FROM (SELECT post_id, count(depth) AS n FROM placed GROUP BY post_id, depth) GROUP BY post_id
), posts AS (
  SELECT post_id, count(*) AS comments, count(depth) AS n, count(*) FILTER (WHERE depth = 1) AS top_level,
         max(depth) AS max_depth, avg(depth) AS mean_depth, sum(s) AS s1, sum(s * s) AS s2
  FROM placed GROUP BY post_id
)
SELECT post_id, comments, comments - n AS detached, top_level, max_depth, mean_depth, w AS max_width,
       CASE WHEN n > 0 THEN CAST((n + 1) * s1 - s2 AS DOUBLE) / ((n + 1) * n / 2) END AS structural_virality
FROM posts JOIN widths USING (post_id)
