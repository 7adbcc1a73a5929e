-- Replies counted by the business area of their last POI, or 'none'.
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
last AS (
  SELECT reply_id, status,
    CASE WHEN json_type(j, '$.regeocode.pois') = 'ARRAY' AND json_array_length(j, '$.regeocode.pois') > 0
         THEN json_extract(j, '$.regeocode.pois[' || CAST(json_array_length(j, '$.regeocode.pois') - 1 AS VARCHAR) || ']') END AS poi
  FROM s
),
lab AS (
  SELECT CASE WHEN status = 1 THEN
    CASE json_type(poi, '$.businessarea') WHEN 'VARCHAR' THEN json_extract_string(poi, '$.businessarea')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(poi, '$.businessarea') AS VARCHAR) END END AS label
  FROM last
)
SELECT coalesce(label, 'none') AS businessarea, count(*) AS ct FROM lab GROUP BY 1
