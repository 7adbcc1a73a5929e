-- POI counts by business area (excluding '[]') and by type piece.
WITH r AS (
  SELECT reply_id, lat, long,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM geo_replies
),
s AS (
  SELECT *,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.status'), '[+-]?[0-9]+')
         THEN coalesce(TRY_CAST(json_extract_string(j, '$.status') AS INTEGER), 0) ELSE 0 END AS status
  FROM r
),
items AS (
  SELECT reply_id, status,
    CASE WHEN json_type(j, '$.regeocode.pois') = 'ARRAY' THEN json_extract(j, '$.regeocode.pois[*]') ELSE [] END AS items
  FROM s
),
p AS (
  SELECT reply_id, status, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS poi FROM items
),
poi AS (
  SELECT reply_id, status, pos,
    CASE json_type(poi, '$.businessarea') WHEN 'VARCHAR' THEN json_extract_string(poi, '$.businessarea')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(poi, '$.businessarea') AS VARCHAR) END AS businessarea,
    json_extract_string(poi, '$.type') AS type
  FROM p
),
pieces AS (
  SELECT businessarea, unnest(CASE WHEN coalesce(regexp_replace(type, ';+$', ''), '') = '' THEN []
                              ELSE string_split(regexp_replace(type, ';+$', ''), ';') END) AS piece
  FROM poi WHERE status <> 0
)
SELECT 'area' AS kind, businessarea AS name, count(*) AS ct FROM poi
WHERE status <> 0 AND businessarea IS DISTINCT FROM '[]' GROUP BY businessarea
UNION ALL
SELECT 'type', piece, count(*) FROM pieces GROUP BY piece
