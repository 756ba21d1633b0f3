-- Comment rows that pass validation, unchanged.
SELECT * FROM comments
WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9a-z]+')
  AND link_id IS NOT NULL AND regexp_full_match(link_id, 't3_[0-9a-z]+')
  AND created_utc IS NOT NULL
  AND retrieved_on IS NOT NULL AND retrieved_on >= created_utc
  AND (controversiality IS NULL OR controversiality IN (0, 1))
  AND yyyy IS NOT NULL AND mm IS NOT NULL AND mm BETWEEN 1 AND 12
