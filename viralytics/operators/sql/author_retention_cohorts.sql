-- Monthly cohorts of authors by first activity, and how many are active in each later month.
WITH a AS (
  SELECT author, created_utc FROM submissions UNION ALL SELECT author, created_utc FROM comments
), m AS (
  SELECT DISTINCT author, CAST(date_trunc('month', DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER)) AS DATE) AS month
  FROM a WHERE author NOT IN ('[deleted]', 'AutoModerator')
), f AS (
  SELECT author, min(month) AS cohort_month FROM m GROUP BY author
), c AS (
  SELECT cohort_month, count(*) AS cohort_authors FROM f GROUP BY cohort_month
), grid AS (
  SELECT cohort_month, cohort_authors,
         CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS months_since
  FROM c
), s AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
  FROM m JOIN f USING (author) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_authors, coalesce(n, 0) AS active_authors,
       ((2 * coalesce(n, 0) * 100000 + cohort_authors) // (2 * cohort_authors)) / 1000.0 AS retention_pct
FROM grid LEFT JOIN s USING (cohort_month, months_since)
