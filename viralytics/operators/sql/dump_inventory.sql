-- Rows, ids, repeats and time span per table and dump month, missing months with zeros.
WITH t AS (
  SELECT 'submissions' AS table_name, yyyy * 12 + mm - 1 AS m, id, created_utc, CAST(s AS VARCHAR) AS whole FROM submissions s WHERE mm BETWEEN 1 AND 12
  UNION ALL
  SELECT 'comments', yyyy * 12 + mm - 1, id, created_utc, CAST(c AS VARCHAR) FROM comments c WHERE mm BETWEEN 1 AND 12
), g AS (
  SELECT table_name, m, count(*) AS n, count(DISTINCT id) AS ids, count(DISTINCT whole) AS different,
         min(created_utc) AS low, max(created_utc) AS high FROM t GROUP BY table_name, m
), months AS (
  SELECT table_name, unnest(range(min(m), max(m) + 1)) AS m FROM g GROUP BY table_name
)
SELECT table_name, CAST(m // 12 AS INTEGER) AS yyyy, CAST(m % 12 + 1 AS INTEGER) AS mm, coalesce(n, 0) AS rows,
       coalesce(ids, 0) AS distinct_ids, coalesce(n - different, 0) AS repeated_rows, low AS first_created_utc, high AS last_created_utc
FROM months LEFT JOIN g USING (table_name, m)
