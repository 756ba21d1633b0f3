-- Viral share for each UTC (weekday, hour) pair.
WITH clean AS (
  SELECT *, CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS INTEGER) AS dayofweek,
         CAST(hour(make_timestamp(created_utc * 1000000)) AS INTEGER) AS hour_utc
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), g AS (
  SELECT dayofweek, hour_utc, count(*) AS total_posts,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts
  FROM clean GROUP BY dayofweek, hour_utc
)
SELECT dayofweek, hour_utc, total_posts, viral_posts,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS viral_rate_pct
FROM g ORDER BY dayofweek, hour_utc
