-- Per-author history over clean posts without the bot account.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND author <> 'AutoModerator'
), g AS (
  SELECT author, count(*) AS post_count,
         CAST(count(*) FILTER (WHERE score >= 1000 OR num_comments >= 100) AS BIGINT) AS viral_posts,
         CAST(sum(score) AS BIGINT) AS s, count(score) AS ns,
         CAST(sum(num_comments) AS BIGINT) AS c, count(num_comments) AS nc, max(score) AS max_score
  FROM clean GROUP BY author
)
SELECT author, post_count, viral_posts,
       CASE WHEN ns > 0 THEN sign(s) * ((2 * abs(s) * 100 + ns) // (2 * ns)) / 100.0 END AS avg_score,
       CASE WHEN nc > 0 THEN sign(c) * ((2 * abs(c) * 100 + nc) // (2 * nc)) / 100.0 END AS avg_comments,
       max_score,
       ((2 * viral_posts * 100000 + post_count) // (2 * post_count)) / 1000.0 AS viral_rate_pct
FROM g
