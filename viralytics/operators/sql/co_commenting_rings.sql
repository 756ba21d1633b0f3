-- Authors who comment on at least three of the same posts within five minutes of each other.
WITH RECURSIVE c AS (
  SELECT DISTINCT link_id, author, created_utc FROM comments WHERE author NOT IN ('[deleted]', 'AutoModerator')
), m AS (
  SELECT DISTINCT x.author AS a, y.author AS b, link_id FROM c x JOIN c y USING (link_id)
  WHERE x.author <> y.author AND abs(x.created_utc - y.created_utc) <= 300
), p AS (SELECT a, b FROM m GROUP BY a, b HAVING count(*) >= 3
), r AS (SELECT a AS author, a AS other FROM p UNION SELECT r.author, p.b FROM r JOIN p ON r.other = p.a
), g AS (SELECT author, min(other) AS ring, count(*) AS ring_authors FROM r GROUP BY author
), j AS (SELECT a AS author, count(DISTINCT b) AS partners, count(DISTINCT link_id) AS joint_posts FROM m JOIN p USING (a, b) GROUP BY a
), n AS (SELECT author, count(DISTINCT link_id) AS commented_posts FROM c GROUP BY author)
SELECT author, ring, ring_authors, partners, joint_posts, commented_posts FROM g JOIN j USING (author) JOIN n USING (author)
