-- The area table plus each unknown log cell resolved by a stored reply with areas:
-- the reply with the smallest parsed lat, then long, then areas wins.
WITH cells_pt AS (
  SELECT l.*, CASE WHEN regexp_full_match(coalesce(lat, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plat, CASE WHEN regexp_full_match(coalesce(long, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plon FROM ad_log l
),
cells_xy AS (
  SELECT *, CAST(least(floor(plon / 0.010986328125) + 16384, 32767) AS INTEGER) AS gx,
            CAST(least(floor(plat / 0.0054931640625) + 16384, 32767) AS INTEGER) AS gy,
         NOT isnan(plat) AND NOT isnan(plon) AND plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 AS ok
  FROM cells_pt
),
cells AS (
  SELECT *, CASE WHEN ok THEN
    substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 12) & 7) * 4 + ((gy >> 13) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 10) & 7) * 4 + ((gx >> 10) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 7) & 7) * 4 + ((gy >> 8) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 5) & 7) * 4 + ((gx >> 5) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 2) & 7) * 4 + ((gy >> 3) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 0) & 7) * 4 + ((gx >> 0) & 3) + 1) AS INTEGER), 1)
  END AS geohash
  FROM cells_xy
),
r AS (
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
),
ra AS (
  SELECT i.reply_id, g.lat, g.long, CASE WHEN i.status <> 0 THEN
    list_filter(list_transform(i.items, lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END),
                lambda n: n IS NOT NULL) ELSE [] END AS areas
  FROM items i JOIN geo_replies g ON i.reply_id = g.reply_id
),
rc_pt AS (
  SELECT ra.*, CASE WHEN regexp_full_match(coalesce(lat, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plat, CASE WHEN regexp_full_match(coalesce(long, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plon FROM ra
),
rc_xy AS (
  SELECT *, CAST(least(floor(plon / 0.010986328125) + 16384, 32767) AS INTEGER) AS gx,
            CAST(least(floor(plat / 0.0054931640625) + 16384, 32767) AS INTEGER) AS gy,
         NOT isnan(plat) AND NOT isnan(plon) AND plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 AS ok
  FROM rc_pt
),
rc AS (
  SELECT *, CASE WHEN ok THEN
    substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 12) & 7) * 4 + ((gy >> 13) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 10) & 7) * 4 + ((gx >> 10) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 7) & 7) * 4 + ((gy >> 8) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 5) & 7) * 4 + ((gx >> 5) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gx >> 2) & 7) * 4 + ((gy >> 3) & 3) + 1) AS INTEGER), 1) || substr('028b139c46df57eghksujmtvnqwyprxz', CAST((((gy >> 0) & 7) * 4 + ((gx >> 0) & 3) + 1) AS INTEGER), 1)
  END AS geohash
  FROM rc_xy
),
wanted AS (SELECT DISTINCT geohash FROM cells WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM area_cells)),
best AS (
  SELECT geohash, arg_min(areas, {'a': plat, 'b': plon, 'c': areas}) AS areas FROM rc
  WHERE len(areas) > 0 AND geohash IN (SELECT geohash FROM wanted) GROUP BY geohash
)
SELECT geohash, areas FROM area_cells
UNION ALL
SELECT geohash, areas FROM best
