-- Viral posts per UTC hour against the number expected from the same communities and kinds of post.
WITH p AS (
  SELECT community, is_self, CAST(created_utc // 3600 % 24 AS INTEGER) AS hour_utc,
         CAST(coalesce(score >= 1000 OR num_comments >= 100, false) AS INTEGER) AS viral
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
), e AS (SELECT *, avg(viral) OVER (PARTITION BY community, is_self) AS share FROM p)
SELECT hour_utc, count(*) AS total_posts, CAST(sum(viral) AS BIGINT) AS viral_posts, sum(share) AS expected_viral_posts,
       sum(viral) / nullif(sum(share), 0) AS effect
FROM e GROUP BY hour_utc
