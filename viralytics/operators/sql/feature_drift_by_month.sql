-- Distance of each model feature between a dump month and all earlier months.
WITH p AS (
  SELECT yyyy * 100 + mm AS month, community,
         created_utc // 3600 % 24 AS hour_utc, (created_utc // 86400 + 4) % 7 + 1 AS dayofweek,
         coalesce(length(title), 0) AS title_length, coalesce(length(selftext), 0) AS body_length,
         coalesce(is_self::INT, 0) AS is_self, coalesce(over_18::INT, 0) AS over_18,
         coalesce(score >= 1000 OR num_comments >= 100, false)::INT AS label
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), m AS (SELECT DISTINCT month FROM p
), f AS (
  UNPIVOT (SELECT month, hour_utc::BIGINT AS hour_utc, dayofweek::BIGINT AS dayofweek, title_length::BIGINT AS title_length,
                  body_length::BIGINT AS body_length, is_self::BIGINT AS is_self, over_18::BIGINT AS over_18,
                  label::BIGINT AS label FROM p)
  ON hour_utc, dayofweek, title_length, body_length, is_self, over_18, label INTO NAME feature VALUE value
), v AS (
  SELECT m.month, feature, value, count(*) FILTER (f.month = m.month) AS now, count(*) FILTER (f.month < m.month) AS before
  FROM m JOIN f ON f.month <= m.month GROUP BY ALL
), c AS (
  SELECT month, feature, sum(now) OVER g AS month_rows, sum(before) OVER g AS earlier_rows,
         abs(sum(now) OVER o / sum(now) OVER g - sum(before) OVER o / nullif(sum(before) OVER g, 0)) AS apart
  FROM v WINDOW g AS (PARTITION BY month, feature), o AS (PARTITION BY month, feature ORDER BY value)
), q AS (
  SELECT m.month, community, count(*) FILTER (p.month = m.month) AS now, count(*) FILTER (p.month < m.month) AS before
  FROM m JOIN p ON p.month <= m.month GROUP BY ALL
), r AS (
  SELECT month, sum(now) OVER g AS month_rows, sum(before) OVER g AS earlier_rows,
         abs(now / sum(now) OVER g - before / nullif(sum(before) OVER g, 0)) AS apart FROM q WINDOW g AS (PARTITION BY month)
), a AS (
  SELECT month, feature, any_value(month_rows) AS month_rows, any_value(earlier_rows) AS earlier_rows, max(apart) AS distance
  FROM c GROUP BY ALL
  UNION ALL
  SELECT month, 'community', any_value(month_rows), any_value(earlier_rows), sum(apart) / 2 FROM r GROUP BY month
)
SELECT CAST(month // 100 AS INTEGER) AS yyyy, CAST(month % 100 AS INTEGER) AS mm, feature, CAST(month_rows AS BIGINT) AS month_rows,
       CAST(earlier_rows AS BIGINT) AS earlier_rows, distance
FROM a WHERE earlier_rows > 0
