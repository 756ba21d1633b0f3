-- Ordinary posts: three-valued logic drops NULL authors and NULL flags.
SELECT *
FROM submissions
WHERE author <> '[deleted]' AND NOT stickied AND NOT locked AND NOT quarantine AND distinguished IS NULL
