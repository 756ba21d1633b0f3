-- Class weights over the training side of the id-hash split.
WITH f AS (
  SELECT CASE WHEN (score >= 1000 OR num_comments >= 100) THEN 1.0 ELSE 0.0 END AS label
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND id IS NOT NULL AND CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 100 >= 20
), t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS v FROM f)
SELECT label, count(*) AS rows, CASE WHEN label = 1.0 THEN (any_value(t.n) - any_value(t.v)) / any_value(t.v) ELSE 1.0 END AS weight
FROM f, t GROUP BY label ORDER BY label
