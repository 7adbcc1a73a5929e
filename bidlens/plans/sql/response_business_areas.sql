-- Business-area names of each geocoding reply.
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
    CASE WHEN json_type(j, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
         THEN json_extract(j, '$.regeocode.addressComponent.businessAreas[*]') ELSE [] END AS items
  FROM s
)
SELECT reply_id,
  CASE WHEN status <> 0 THEN
    list_filter(list_transform(items, lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END),
                lambda n: n IS NOT NULL)
  ELSE [] END AS areas
FROM items
