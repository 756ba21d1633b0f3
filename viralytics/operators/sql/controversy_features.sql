-- Per-post controversy rates joined to post attributes.
WITH c AS (
  SELECT CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS post_id, *
  FROM comments WHERE author <> '[deleted]' AND body <> '[removed]'
), r AS (
  SELECT post_id, avg(controversiality) AS controversy_rate, avg(score) AS avg_comment_score,
         CASE WHEN count(controversiality) = 0 THEN NULL WHEN sum(controversiality) * 100 >= 20 * count(controversiality) THEN 1 ELSE 0 END AS lab
  FROM c GROUP BY post_id HAVING count(*) >= 5
)
SELECT p.id, p.community, coalesce(CAST(r.lab AS DOUBLE), 0.0) AS label,
       coalesce(r.controversy_rate, 0.0) AS controversy_rate, coalesce(r.avg_comment_score, 0.0) AS avg_comment_score,
       CAST(hour(make_timestamp(p.created_utc * 1000000)) AS DOUBLE) AS hour_utc,
       CAST(dayofweek(make_timestamp(p.created_utc * 1000000)) + 1 AS DOUBLE) AS dayofweek,
       CAST(coalesce(length(p.title), 0) AS DOUBLE) AS title_length,
       coalesce(CAST(p.score AS DOUBLE), 0.0) AS score, coalesce(CAST(p.num_comments AS DOUBLE), 0.0) AS num_comments,
       coalesce(CAST(p.over_18 AS DOUBLE), 0.0) AS over_18
FROM r JOIN submissions p ON p.id = r.post_id
WHERE p.author <> '[deleted]' AND NOT p.stickied
