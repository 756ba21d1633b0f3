-- Posts whose id hashes (first 8 hex digits of MD5, mod 10000) below 200.
SELECT * FROM submissions
WHERE CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 10000 < 200
