-- 80/20 split of posts by a hash of their id.
SELECT id, CASE WHEN CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM submissions WHERE id IS NOT NULL
