-- Vocabulary terms in viral titles and in no average title.
WITH docs AS (
  SELECT row_number() OVER () AS doc, lower(title) AS t, (score >= 1000 OR num_comments >= 100) AS v
  FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
    AND title IS NOT NULL AND length(title) > 5
), toks AS (
  SELECT doc, unnest(regexp_split_to_array(t, '[ \t\n\r\f\x0B]')) AS term FROM docs
), kept AS (
  SELECT * FROM toks WHERE term <> '' AND term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
), stats AS (
  SELECT term, count(*) AS term_count, count(DISTINCT doc) AS doc_count FROM kept GROUP BY term
), vocab AS (
  SELECT term, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_count + 1)) AS idf
  FROM stats WHERE doc_count >= 5 ORDER BY term_count DESC, term LIMIT 10000
), grp AS (
  SELECT doc, CASE WHEN v THEN 'viral' WHEN NOT v THEN 'average' END AS "group" FROM docs
), scores AS (
  SELECT g."group", k.term, count(*) * any_value(vo.idf) AS tfidf_score, count(DISTINCT k.doc) AS docs
  FROM kept k JOIN vocab vo USING (term) JOIN grp g USING (doc)
  WHERE g."group" IS NOT NULL GROUP BY ALL
), sizes AS (SELECT "group", count(*) AS n FROM grp WHERE "group" IS NOT NULL GROUP BY ALL)
SELECT term, docs AS viral_docs, tfidf_score FROM scores
WHERE "group" = 'viral' AND docs > 0
  AND term NOT IN (SELECT term FROM scores WHERE "group" = 'average' AND docs > 0)
