-- Clean posts, viral ones and rows with an unknown flag.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), g AS (
  SELECT count(*) AS total_posts,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts,
         CAST(count(*) FILTER (WHERE (score >= 1000 OR num_comments >= 100) IS NULL) AS BIGINT) AS unknown_posts
  FROM clean
)
SELECT total_posts, viral_posts, unknown_posts,
       CASE WHEN total_posts > 0 THEN ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 END AS viral_share_pct
FROM g
