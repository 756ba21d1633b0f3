-- Fewest top-scoring posts whose scores reach each share of the total.
WITH clean AS (
  SELECT score FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0
), r AS (
  SELECT score, row_number() OVER (ORDER BY score DESC) AS k,
         sum(score) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM clean
), t AS (SELECT count(*) AS n, sum(score) AS s FROM clean),
q AS (SELECT unnest([0.5, 0.8, 0.95]) AS score_share)
SELECT CAST(q.score_share AS DOUBLE) AS score_share,
       CASE WHEN coalesce(t.s, 0) = 0 THEN 0 ELSE (SELECT min(k) FROM r WHERE run * 100 >= q.score_share * 100 * t.s) END AS posts_needed,
       CASE WHEN coalesce(t.s, 0) = 0 THEN NULL ELSE (SELECT min(k) FROM r WHERE run * 100 >= q.score_share * 100 * t.s) * 100.0 / t.n END AS pct_of_posts,
       CASE WHEN coalesce(t.s, 0) = 0 THEN NULL ELSE (SELECT min(score) FROM r WHERE k = (SELECT min(k) FROM r WHERE run * 100 >= q.score_share * 100 * t.s)) END AS min_score_included
FROM q, t ORDER BY score_share
