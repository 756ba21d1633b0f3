-- First 500000 post rows in id order, then retrieval and creation time.
SELECT * FROM submissions WHERE id IS NOT NULL
ORDER BY id, retrieved_on NULLS FIRST, created_utc NULLS FIRST LIMIT 500000
