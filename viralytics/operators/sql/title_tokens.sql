-- Lower-cased title terms split on single ASCII white space, stop words removed.
WITH p AS (
  SELECT row_number() OVER () AS r, id, regexp_split_to_array(lower(title), '[ \t\n\r\f\x0B]') AS parts
  FROM submissions WHERE title IS NOT NULL
), u AS (
  SELECT r, id, unnest(parts) AS term, unnest(range(len(parts))) AS pos FROM p
)
SELECT p.id, coalesce(list(u.term ORDER BY u.pos) FILTER (WHERE u.term <> '' AND u.term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)), []) AS terms
FROM p LEFT JOIN u USING (r)
GROUP BY p.r, p.id
