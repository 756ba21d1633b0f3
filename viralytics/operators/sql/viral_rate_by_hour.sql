-- Viral share and rounded means by UTC hour of creation.
WITH clean AS (
  SELECT *, CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER) AS hour_utc FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), g AS (
  SELECT hour_utc, count(*) AS total_posts,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts,
         CAST(sum(score) AS BIGINT) AS s, count(score) AS ns,
         CAST(sum(num_comments) AS BIGINT) AS c, count(num_comments) AS nc
  FROM clean GROUP BY hour_utc
)
SELECT hour_utc, total_posts, viral_posts,
       CASE WHEN ns > 0 THEN sign(s) * ((2 * abs(s) * 100 + ns) // (2 * ns)) / 100.0 END AS avg_score,
       CASE WHEN nc > 0 THEN sign(c) * ((2 * abs(c) * 100 + nc) // (2 * nc)) / 100.0 END AS avg_comments,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS viral_rate_pct
FROM g ORDER BY hour_utc
