-- Earliest viral snapshot per post.
SELECT id, community, created_utc, first_viral_seen FROM (
  SELECT id, community, created_utc, retrieved_on AS first_viral_seen,
         row_number() OVER (PARTITION BY id ORDER BY retrieved_on NULLS LAST, score DESC NULLS LAST, community NULLS FIRST, created_utc NULLS FIRST) AS rn
  FROM submissions WHERE coalesce(score >= 1000 OR num_comments >= 100, false) AND id IS NOT NULL
) WHERE rn = 1
