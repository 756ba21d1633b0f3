-- Every snapshot with the deletions that the newest snapshot of its id shows.
WITH r AS (
  SELECT 'post' AS kind, id, retrieved_on, yyyy, mm, author, selftext AS text FROM submissions
  UNION ALL
  SELECT 'comment', id, retrieved_on, yyyy, mm, author, body FROM comments
), k AS (
  SELECT *, rank() OVER (PARTITION BY kind, id ORDER BY retrieved_on DESC NULLS LAST) = 1 AS newest FROM r
), f AS (
  SELECT kind, id, bool_or(newest AND text = '[deleted]') AS d, bool_or(newest AND text = '[removed]') AS m,
         bool_or(newest AND author = '[deleted]') AS a
  FROM k GROUP BY kind, id
)
SELECT kind, id, retrieved_on, yyyy, mm, CASE WHEN a THEN '[deleted]' ELSE author END AS author,
       CASE WHEN d THEN '[deleted]' WHEN m THEN '[removed]' ELSE text END AS text
FROM r JOIN f USING (kind, id)
