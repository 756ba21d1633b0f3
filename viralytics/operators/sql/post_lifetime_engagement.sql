-- Per post id: earliest and latest snapshot (ties at one snapshot time: lowest
-- values first for the earliest, highest for the latest) and the growth between.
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
n AS (SELECT id, count(DISTINCT retrieved_on) AS snapshots FROM s GROUP BY id)
SELECT n.id, l.community, l.created_utc, n.snapshots,
       f.retrieved_on AS first_retrieved_on, l.retrieved_on AS last_retrieved_on,
       f.score AS first_score, l.score AS last_score, l.score - f.score AS score_gain,
       f.num_comments AS first_num_comments, l.num_comments AS last_num_comments,
       l.num_comments - f.num_comments AS comment_gain,
       (l.retrieved_on - f.retrieved_on) / 3600.0 AS hours_observed,
       CASE WHEN l.retrieved_on > f.retrieved_on
            THEN (l.score - f.score) / ((l.retrieved_on - f.retrieved_on) / 3600.0) END AS score_gain_per_hour,
       (f.retrieved_on - l.created_utc) / 3600.0 AS hours_to_first_snapshot,
       (l.score >= 1000 OR l.num_comments >= 100) AS viral
FROM n JOIN f ON f.id = n.id JOIN l ON l.id = n.id
