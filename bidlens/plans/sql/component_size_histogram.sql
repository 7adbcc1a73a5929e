-- Number of components of each size.
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM link_edges UNION SELECT dst, src FROM link_edges
),
nodes AS (SELECT id FROM link_vertices UNION SELECT a FROM e),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a
),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component)
SELECT size, count(*) AS components FROM sizes GROUP BY size
