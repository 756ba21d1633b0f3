-- Share of each post's comments the site marked controversial (posts with 5+ comments).
WITH c AS (
  SELECT CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS post_id, *
  FROM comments WHERE author <> '[deleted]' AND body <> '[removed]'
)
SELECT post_id, count(*) AS comment_count, avg(controversiality) AS controversy_rate, avg(score) AS avg_comment_score,
       CAST(CASE WHEN count(controversiality) = 0 THEN NULL WHEN sum(controversiality) * 100 >= 20 * count(controversiality) THEN 1 ELSE 0 END AS INTEGER) AS is_controversial
FROM c GROUP BY post_id HAVING count(*) >= 5
