-- Share of viral clean posts per community, half-up rounding done in integers.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), g AS (
  SELECT community,
         count(*) AS total_posts,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts,
         avg(score) AS avg_score,
         avg(num_comments) AS avg_comments
  FROM clean GROUP BY community HAVING count(*) >= 1000
)
SELECT community, total_posts, viral_posts, avg_score, avg_comments,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS virality_rate_pct
FROM g
ORDER BY virality_rate_pct DESC, total_posts DESC, community ASC NULLS LAST
LIMIT 200
