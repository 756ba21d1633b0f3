-- Post rows that pass validation, unchanged.
SELECT * FROM submissions
WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9a-z]+')
  AND created_utc IS NOT NULL
  AND retrieved_on IS NOT NULL AND retrieved_on >= created_utc
  AND coalesce(num_comments >= 0, true)
  AND yyyy IS NOT NULL AND mm IS NOT NULL AND mm BETWEEN 1 AND 12
