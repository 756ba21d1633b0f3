-- Vocabulary of clean titles: term and document counts, top 10000 terms in 5+ documents, idf.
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
)
SELECT term, term_count, doc_count, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_count + 1)) AS idf
FROM stats WHERE doc_count >= 5
ORDER BY term_count DESC, term LIMIT 10000
