-- Clean post volume and viral share per community and UTC creation month.
WITH clean AS (
  SELECT *, CAST(date_trunc('month', make_timestamp(created_utc * 1000000)) AS DATE) AS month FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), g AS (
  SELECT community, month, count(*) AS total_posts,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts,
         CAST(sum(score) AS BIGINT) AS s, count(score) AS ns
  FROM clean GROUP BY community, month
)
SELECT community, month, total_posts, viral_posts,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS viral_rate_pct,
       CASE WHEN ns > 0 THEN sign(s) * ((2 * abs(s) * 100 + ns) // (2 * ns)) / 100.0 END AS avg_score
FROM g
