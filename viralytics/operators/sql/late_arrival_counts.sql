-- Rows per table, dump month and months between creation (UTC) and dump.
WITH r AS (
  SELECT 'submissions' AS table_name, yyyy, mm, created_utc FROM submissions
  UNION ALL
  SELECT 'comments', yyyy, mm, created_utc FROM comments
)
SELECT table_name, yyyy, mm,
       CAST((yyyy * 12 + mm) - (year(make_timestamp(created_utc * 1000000)) * 12 + month(make_timestamp(created_utc * 1000000))) AS INTEGER) AS months_late,
       count(*) AS rows
FROM r WHERE created_utc IS NOT NULL AND yyyy IS NOT NULL AND mm IS NOT NULL
GROUP BY ALL
