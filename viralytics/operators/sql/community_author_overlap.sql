-- Shared real post authors for every pair of the 20 communities with the most
-- distinct post authors (ties by name); community_a is the larger of the two.
WITH p AS (
  SELECT DISTINCT author, community FROM submissions
  WHERE author IS NOT NULL AND community IS NOT NULL AND author NOT IN ('[deleted]', 'AutoModerator')
),
c AS (
  SELECT community, count(*) AS authors FROM p GROUP BY community
  ORDER BY authors DESC, community ASC LIMIT 20
),
r AS (
  SELECT community, authors, row_number() OVER (ORDER BY authors DESC, community ASC) AS pos FROM c
),
s AS (
  SELECT x.community AS ca, y.community AS cb, count(*) AS shared
  FROM p x JOIN p y ON x.author = y.author
  WHERE x.community IN (SELECT community FROM c) AND y.community IN (SELECT community FROM c)
  GROUP BY 1, 2
)
SELECT a.community AS community_a, b.community AS community_b, a.authors AS authors_a, b.authors AS authors_b,
       coalesce(s.shared, 0) AS shared_authors,
       coalesce(s.shared, 0) / (a.authors + b.authors - coalesce(s.shared, 0)) AS jaccard
FROM r a JOIN r b ON a.pos < b.pos
LEFT JOIN s ON s.ca = a.community AND s.cb = b.community
