-- Titles of clean posts found in two or more communities.
WITH p AS (
  SELECT trim(regexp_replace(lower(title), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_key,
         community, id, created_utc, score, coalesce(score >= 1000 OR num_comments >= 100, false) AS viral
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND community IS NOT NULL AND title IS NOT NULL
), k AS (
  SELECT *, first_value(community) OVER (PARTITION BY title_key ORDER BY created_utc, id, community) AS first_community,
         min(created_utc) OVER (PARTITION BY title_key) AS first_created_utc
  FROM p WHERE length(title_key) > 10
)
SELECT title_key, count(DISTINCT community) AS communities, count(DISTINCT id) AS posts, first_community, first_created_utc,
       min(created_utc) FILTER (WHERE community <> first_community) - first_created_utc AS seconds_to_next,
       count(DISTINCT id) FILTER (WHERE viral) AS viral_posts, max(score) AS best_score
FROM k GROUP BY title_key, first_community, first_created_utc HAVING count(DISTINCT community) > 1
