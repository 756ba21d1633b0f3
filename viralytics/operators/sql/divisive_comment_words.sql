-- Log odds of a comment being marked controversial with and without a word.
WITH u AS (
  SELECT controversiality = 1 AS marked, body FROM comments
  WHERE author <> '[deleted]' AND body NOT IN ('[deleted]', '[removed]') AND controversiality IS NOT NULL
), w AS (
  SELECT marked, unnest(list_distinct(list_transform(regexp_split_to_array(body, '[\t-\r \x{85}\p{Z}]+'),
         lambda p: regexp_replace(lower(p), '[^\p{L}]', '', 'g')))) AS word FROM u
), s AS (SELECT regexp_replace(lower(word), '[^\p{L}]', '', 'g') AS word FROM stop_words
), t AS (SELECT count(*) AS n, count(*) FILTER (marked) AS m FROM u
), k AS (
  SELECT word, count(*) AS comments, count(*) FILTER (marked) AS controversial_comments FROM w
  WHERE word <> '' AND word NOT IN (SELECT word FROM s) GROUP BY word HAVING count(*) >= 5
), o AS (
  SELECT k.*, controversial_comments + 0.5::DOUBLE AS a, comments - controversial_comments + 0.5::DOUBLE AS b,
         m - controversial_comments + 0.5::DOUBLE AS c, n - m - comments + controversial_comments + 0.5::DOUBLE AS d FROM k, t
)
SELECT word, comments, controversial_comments, ln(a * d / (b * c)) AS log_odds,
       ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z FROM o
