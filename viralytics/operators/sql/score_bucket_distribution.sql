-- Log-scale score histogram with shares of posts and of score.
WITH clean AS (
  SELECT * FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0
), b AS (
  SELECT CASE WHEN score <= 0 THEN '0' WHEN score <= 1 THEN '1' WHEN score <= 5 THEN '2-5'
              WHEN score <= 10 THEN '6-10' WHEN score <= 50 THEN '11-50' WHEN score <= 100 THEN '51-100'
              WHEN score <= 500 THEN '101-500' WHEN score <= 1000 THEN '501-1000'
              WHEN score <= 5000 THEN '1001-5000' WHEN score <= 10000 THEN '5001-10000' ELSE '10001+' END AS score_bucket,
         count(*) AS post_count, CAST(sum(score) AS BIGINT) AS total_score
  FROM clean GROUP BY 1
), t AS (SELECT sum(post_count) AS n, sum(total_score) AS s FROM b)
SELECT score_bucket, post_count, total_score,
       ((2 * post_count * 100000 + n) // (2 * n)) / 1000.0 AS pct_of_posts,
       CASE WHEN s > 0 THEN ((2 * total_score * 100000 + s) // (2 * s)) / 1000.0 END AS pct_of_total_score
FROM b, t
