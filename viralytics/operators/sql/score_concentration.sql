-- Posts at or above each score threshold and their share of all score.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0
), t AS (SELECT count(*) AS n, CAST(sum(score) AS BIGINT) AS s FROM clean),
th AS (SELECT unnest([1000, 5000, 10000, 50000]) AS score_threshold),
c AS (
  SELECT score_threshold,
         (SELECT count(*) FROM clean WHERE score >= score_threshold) AS post_count,
         (SELECT coalesce(CAST(sum(score) AS BIGINT), 0) FROM clean WHERE score >= score_threshold) AS total_score_above
  FROM th
)
SELECT CAST(score_threshold AS BIGINT) AS score_threshold, post_count,
       CASE WHEN n > 0 THEN ((2 * post_count * 1000000 + n) // (2 * n)) / 10000.0 END AS pct_of_posts,
       total_score_above,
       CASE WHEN s > 0 THEN ((2 * total_score_above * 10000 + s) // (2 * s)) / 100.0 END AS pct_of_total_score
FROM c, t ORDER BY score_threshold
