-- Newest snapshot per comment id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, yyyy * 100 + mm ASC NULLS LAST,
             body ASC NULLS LAST,
             -- full ties: any row may win; this picks the first by all columns, NULL first
             link_id NULLS FIRST, author NULLS FIRST, controversiality NULLS FIRST, created_utc NULLS FIRST) AS rn
  FROM comments WHERE id IS NOT NULL
) WHERE rn = 1
