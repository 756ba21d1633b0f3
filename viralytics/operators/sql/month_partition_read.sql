-- Dump month 2023-06 of the posts.
SELECT * FROM submissions WHERE yyyy = 2023 AND mm = 6
