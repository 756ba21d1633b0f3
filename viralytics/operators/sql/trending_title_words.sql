-- Each week's 50 title words with the largest growth against the four weeks before.
WITH docs AS (
  SELECT row_number() OVER () AS doc, lower(title) AS t,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER)) AS DATE) AS week
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND title IS NOT NULL AND length(title) > 5
), terms AS (
  SELECT DISTINCT doc, week, unnest(regexp_split_to_array(t, '[ \t\n\r\f\x0B]')) AS term FROM docs
), counts AS (
  SELECT week, term, count(*) AS n FROM terms
  WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY week, term
), grown AS (
  SELECT a.week, a.term, a.n AS week_posts, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS prior_posts
  FROM counts a LEFT JOIN counts b ON a.term = b.term AND b.week < a.week AND b.week >= a.week - 28
  WHERE a.n >= 5 AND a.week >= (SELECT min(week) FROM docs) + 28 GROUP BY ALL
), ranked AS (
  SELECT *, (week_posts + 1) / (prior_posts / 4 + 1) AS growth FROM grown
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY growth DESC, week_posts DESC, term) AS INTEGER) AS rank,
       term, week_posts, prior_posts, growth
FROM ranked QUALIFY rank <= 50
