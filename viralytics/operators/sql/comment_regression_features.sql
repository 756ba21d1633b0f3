-- Features for predicting comment counts from clean posts with non-negative score and comments.
SELECT id, community, CAST(num_comments AS DOUBLE) AS label, CAST(score AS DOUBLE) AS score,
       CAST(hour(make_timestamp(created_utc * 1000000)) AS DOUBLE) AS hour_utc,
       CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS DOUBLE) AS dayofweek,
       CAST(coalesce(length(title), 0) AS DOUBLE) AS title_length,
       CAST(coalesce(length(selftext), 0) AS DOUBLE) AS body_length,
       coalesce(CAST(is_self AS DOUBLE), 0.0) AS is_self, coalesce(CAST(over_18 AS DOUBLE), 0.0) AS over_18
FROM submissions
WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
  AND score >= 0 AND num_comments >= 0
