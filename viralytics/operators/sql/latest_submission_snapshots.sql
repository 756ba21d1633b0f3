-- Newest snapshot per post id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, num_comments DESC NULLS LAST,
             yyyy * 100 + mm ASC NULLS LAST,
             -- full ties: any row may win; this picks the first by all columns, NULL first
             author NULLS FIRST, community NULLS FIRST, title NULLS FIRST, selftext NULLS FIRST,
             created_utc NULLS FIRST, is_self NULLS FIRST, over_18 NULLS FIRST, stickied NULLS FIRST,
             locked NULLS FIRST, quarantine NULLS FIRST, distinguished NULLS FIRST) AS rn
  FROM submissions WHERE id IS NOT NULL
) WHERE rn = 1
