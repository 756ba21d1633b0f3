-- Earlier clean posts of the same author (strictly earlier second) and how many were viral.
WITH clean AS (
  SELECT id, author, created_utc, CASE WHEN (score >= 1000 OR num_comments >= 100) THEN 1 ELSE 0 END AS v
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), w AS (
  SELECT id, author, created_utc,
         count(*) OVER (PARTITION BY author ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_posts,
         coalesce(sum(v) OVER (PARTITION BY author ORDER BY created_utc RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_viral
  FROM clean
)
SELECT id, author, created_utc, prior_posts, CAST(prior_viral AS BIGINT) AS prior_viral,
       CASE WHEN prior_posts > 0 THEN prior_viral / prior_posts END AS prior_viral_rate
FROM w
