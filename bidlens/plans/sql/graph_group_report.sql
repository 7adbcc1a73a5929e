-- Each component with its declared members (name, age), sorted by name then age, null age first.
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
m AS (
  SELECT c.component, list({'name': v.name, 'age': v.age} ORDER BY v.name ASC NULLS FIRST, v.age ASC NULLS FIRST) AS members
  FROM link_vertices v JOIN comp c ON v.id = c.id GROUP BY c.component
)
SELECT component, CAST(len(members) AS BIGINT) AS member_count, members FROM m
