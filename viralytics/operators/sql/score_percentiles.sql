-- Exact lower-rank percentiles and totals over clean non-negative-score posts.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0
)
SELECT CAST(quantile_disc(score, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999]) AS BIGINT[]) AS score_pcts,
       CAST(quantile_disc(num_comments, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999]) AS BIGINT[]) AS comments_pcts,
       avg(score) AS avg_score, avg(num_comments) AS avg_comments,
       max(score) AS max_score, max(num_comments) AS max_comments,
       CAST(sum(score) AS BIGINT) AS total_score, count(*) AS total_posts
FROM clean
