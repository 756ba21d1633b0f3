-- Growth between a post's earliest and latest snapshot, averaged per viral group
-- of the latest snapshot, over posts seen in at least two snapshots.
WITH s AS (
  SELECT * FROM submissions WHERE id IS NOT NULL AND retrieved_on IS NOT NULL
),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC, score ASC NULLS FIRST,
      num_comments ASC NULLS FIRST, community ASC NULLS FIRST, created_utc ASC NULLS FIRST) AS rn FROM s
  ) WHERE rn = 1
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, score DESC NULLS LAST,
      num_comments DESC NULLS LAST, community DESC NULLS LAST, created_utc DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1
),
n AS (SELECT id, count(DISTINCT retrieved_on) AS snapshots FROM s GROUP BY id),
p AS (
  SELECT n.snapshots,
         (l.retrieved_on - f.retrieved_on) / 3600.0 AS hours_observed,
         l.score - f.score AS score_gain,
         l.num_comments - f.num_comments AS comment_gain,
         CASE WHEN l.retrieved_on > f.retrieved_on
              THEN (l.score - f.score) / ((l.retrieved_on - f.retrieved_on) / 3600.0) END AS score_gain_per_hour,
         (l.score >= 1000 OR l.num_comments >= 100) AS viral
  FROM n JOIN f ON f.id = n.id JOIN l ON l.id = n.id
)
SELECT CASE WHEN viral THEN 'viral' WHEN NOT viral THEN 'average' END AS "group",
       count(*) AS posts,
       avg(hours_observed) AS avg_hours_observed,
       avg(score_gain) AS avg_score_gain,
       avg(comment_gain) AS avg_comment_gain,
       avg(score_gain_per_hour) AS avg_score_gain_per_hour
FROM p WHERE snapshots >= 2
GROUP BY 1
