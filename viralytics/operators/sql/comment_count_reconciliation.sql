-- Reported comment count of the newest snapshot against distinct comments found.
WITH newest AS (
  SELECT id, num_comments FROM (
    SELECT id, num_comments,
           row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
    FROM submissions WHERE id IS NOT NULL
  ) WHERE rn = 1
), found AS (
  SELECT link_id, count(DISTINCT id) AS n FROM comments WHERE id IS NOT NULL GROUP BY link_id
)
SELECT p.id AS post_id, p.num_comments AS reported_comments, coalesce(f.n, 0) AS found_comments,
       p.num_comments - coalesce(f.n, 0) AS difference
FROM newest p LEFT JOIN found f ON f.link_id = 't3_' || p.id
