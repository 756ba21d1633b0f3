-- Viral share of clean posts by the distinct comments of their first hour.
WITH p AS (
  SELECT row_number() OVER () AS r, * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), e AS (
  SELECT r, count(DISTINCT c.id) AS n FROM p JOIN comments c
    ON c.link_id = 't3_' || p.id AND c.created_utc >= p.created_utc AND c.created_utc < p.created_utc + 3600
  GROUP BY r
), g AS (
  SELECT CASE WHEN n IS NULL THEN '0' WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20'
              WHEN n <= 100 THEN '21-100' ELSE '100+' END AS early_comments,
         count(*) AS total_posts, count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS viral_posts,
         sum(num_comments) AS s, count(num_comments) AS c
  FROM p LEFT JOIN e USING (r) GROUP BY 1
)
SELECT early_comments, total_posts, viral_posts,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS viral_rate_pct,
       CASE WHEN c > 0 THEN CAST(round(CAST(s AS DECIMAL(30, 6)) / c, 2) AS DOUBLE) END AS avg_comments
FROM g
