-- Gini of score from row ranks over clean non-negative-score posts.
WITH clean AS (
  SELECT score FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0
), r AS (SELECT score, row_number() OVER (ORDER BY score) AS i FROM clean),
a AS (SELECT count(*) AS n, CAST(sum(score) AS BIGINT) AS s, sum(CAST(i AS HUGEINT) * score) AS t FROM r)
SELECT n AS posts, s AS total_score,
       CASE WHEN n > 0 AND s > 0 THEN 2.0 * CAST(t AS DOUBLE) / (CAST(n AS DOUBLE) * s) - (n + 1.0) / n END AS gini
FROM a
