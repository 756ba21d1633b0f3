-- Dense community index by descending frequency, ties by name; NULL gets the extra bucket.
WITH c AS (SELECT community, count(*) AS rows FROM submissions WHERE community IS NOT NULL GROUP BY community)
SELECT community, CAST(row_number() OVER (ORDER BY rows DESC, community) - 1 AS INTEGER) AS index, rows FROM c
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM c) AS INTEGER), (SELECT count(*) FROM submissions WHERE community IS NULL)
