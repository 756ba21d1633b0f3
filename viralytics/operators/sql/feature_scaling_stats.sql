-- Mean and sample standard deviation of each regression feature on the training side.
WITH f AS (
  SELECT CAST(score AS DOUBLE) AS score,
         CAST(hour(make_timestamp(created_utc * 1000000)) AS DOUBLE) AS hour_utc,
         CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS DOUBLE) AS dayofweek,
         CAST(coalesce(length(title), 0) AS DOUBLE) AS title_length,
         CAST(coalesce(length(selftext), 0) AS DOUBLE) AS body_length,
         coalesce(CAST(is_self AS DOUBLE), 0.0) AS is_self, coalesce(CAST(over_18 AS DOUBLE), 0.0) AS over_18
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND score >= 0 AND num_comments >= 0
    AND id IS NOT NULL AND CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 100 >= 20
), l AS (
  UNPIVOT f ON score, hour_utc, dayofweek, title_length, body_length, is_self, over_18 INTO NAME feature VALUE v
), s AS (
  SELECT feature, count(*) AS rows, avg(v) AS mean, stddev_samp(v) AS std FROM l GROUP BY feature
)
SELECT feature, rows, mean, std, CASE WHEN std IS NULL OR std = 0 THEN 0.0 ELSE 1.0 / std END AS scale FROM s
