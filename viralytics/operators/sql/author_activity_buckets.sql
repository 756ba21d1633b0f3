-- Activity buckets over the per-author history; means of the rounded author means.
WITH h AS (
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
), b AS (
  SELECT CASE WHEN post_count <= 1 THEN '1 post' WHEN post_count <= 5 THEN '2-5 posts'
              WHEN post_count <= 20 THEN '6-20 posts' WHEN post_count <= 100 THEN '21-100 posts'
              ELSE '100+ posts' END AS activity_bucket, *
  FROM h
), g AS (
  SELECT activity_bucket, count(*) AS unique_authors, CAST(sum(post_count) AS BIGINT) AS total_posts,
         CAST(sum(viral_posts) AS BIGINT) AS viral_posts,
         CAST(sum(round(avg_score * 100)) AS BIGINT) AS s, count(avg_score) AS ns,
         CAST(sum(round(avg_comments * 100)) AS BIGINT) AS c, count(avg_comments) AS nc
  FROM b GROUP BY activity_bucket
)
SELECT activity_bucket, unique_authors, total_posts, viral_posts,
       CASE WHEN ns > 0 THEN sign(s) * ((2 * abs(s) + ns) // (2 * ns)) / 100.0 END AS avg_score,
       CASE WHEN nc > 0 THEN sign(c) * ((2 * abs(c) + nc) // (2 * nc)) / 100.0 END AS avg_comments,
       ((2 * viral_posts * 100000 + total_posts) // (2 * total_posts)) / 1000.0 AS viral_rate_pct
FROM g
