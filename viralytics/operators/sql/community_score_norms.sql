-- Exact score percentiles per community and dump month, and over all months up to it.
WITH p AS (
  SELECT community, yyyy, mm, score FROM submissions
  WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL AND score >= 0
), m AS (SELECT DISTINCT community, yyyy, mm FROM p
), month AS (
  SELECT community, yyyy, mm, list_sort(list(score)) AS s FROM p GROUP BY ALL
), so_far AS (
  SELECT m.community, m.yyyy, m.mm, list_sort(list(p.score)) AS s
  FROM m JOIN p ON p.community IS NOT DISTINCT FROM m.community AND (p.yyyy, p.mm) <= (m.yyyy, m.mm) GROUP BY ALL
)
SELECT a.community, a.yyyy, a.mm, len(a.s) AS posts, len(b.s) AS posts_to_date,
       [a.s[(len(a.s) + 1) // 2], a.s[(len(a.s) * 9 + 9) // 10], a.s[(len(a.s) * 99 + 99) // 100]] AS month_pcts,
       [b.s[(len(b.s) + 1) // 2], b.s[(len(b.s) * 9 + 9) // 10], b.s[(len(b.s) * 99 + 99) // 100]] AS to_date_pcts
FROM month a JOIN so_far b ON a.community IS NOT DISTINCT FROM b.community AND a.yyyy = b.yyyy AND a.mm = b.mm
