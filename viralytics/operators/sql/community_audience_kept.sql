-- Exact number of authors active per community and month, in the month before, and in both.
WITH a AS (
  SELECT community, author, created_utc FROM submissions
  UNION ALL
  SELECT s.community, c.author, c.created_utc FROM comments c
  JOIN (SELECT DISTINCT id, community FROM submissions) s ON c.link_id = 't3_' || s.id
), m AS (
  SELECT DISTINCT community, author,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER)) AS DATE) AS month
  FROM a WHERE community IS NOT NULL AND author NOT IN ('[deleted]', 'AutoModerator')
), n AS (SELECT community, month, count(*) AS authors FROM m GROUP BY ALL
), k AS (
  SELECT x.community, x.month, count(*) AS kept FROM m x
  JOIN m y ON x.community = y.community AND x.author = y.author AND x.month = y.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT n.community, n.month, n.authors, coalesce(p.authors, 0) AS prior_authors, coalesce(k.kept, 0) AS kept_authors
FROM n LEFT JOIN n p ON n.community = p.community AND n.month = p.month + INTERVAL 1 MONTH
LEFT JOIN k ON n.community = k.community AND n.month = k.month
