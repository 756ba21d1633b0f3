-- Share of clean posts at ten times the community's lower median score (floor one).
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), m AS (
  SELECT community, count(*) AS total_posts, avg(score) AS avg_score,
         CAST(quantile_disc(score, 0.5) AS BIGINT) AS median_score
  FROM clean GROUP BY community HAVING count(*) >= 1000
), v AS (
  SELECT m.community, m.total_posts, m.avg_score, m.median_score,
         CAST(count(*) FILTER (WHERE c.score >= 10 * greatest(coalesce(m.median_score, 1), 1)) AS BIGINT) AS viral_posts
  FROM m JOIN clean c ON c.community IS NOT DISTINCT FROM m.community
  GROUP BY ALL
)
SELECT community, total_posts, viral_posts, median_score, avg_score,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS virality_rate_pct
FROM v
ORDER BY virality_rate_pct DESC, total_posts DESC, community ASC NULLS LAST
LIMIT 200
