-- Business-area tags per user from the areas of their events' cells.
WITH ev AS (
  SELECT l.*, coalesce(
    CASE WHEN regexp_matches(coalesce(imei, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'IM: ' || imei END,
    CASE WHEN regexp_matches(coalesce(mac, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'MC: ' || mac END,
    CASE WHEN regexp_matches(coalesce(openudid, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'OD: ' || openudid END,
    CASE WHEN regexp_matches(coalesce(androidid, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'AD: ' || androidid END,
    CASE WHEN regexp_matches(coalesce(idfa, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'ID: ' || idfa END,
    CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'IMM: ' || imeimd5 END,
    CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'MCM: ' || macmd5 END,
    CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'ODM: ' || openudidmd5 END,
    CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'ADM: ' || androididmd5 END,
    CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'IDM: ' || idfamd5 END,
    CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'IMS: ' || imeisha1 END,
    CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'MCS: ' || macsha1 END,
    CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'ODS: ' || openudidsha1 END,
    CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'ADS: ' || androididsha1 END,
    CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]') THEN 'IDS: ' || idfasha1 END) AS user_id
  FROM ad_log l
  WHERE coalesce(imei, '') <> '' OR coalesce(mac, '') <> '' OR coalesce(openudid, '') <> '' OR coalesce(androidid, '') <> '' OR coalesce(idfa, '') <> '' OR coalesce(imeimd5, '') <> '' OR coalesce(macmd5, '') <> '' OR coalesce(openudidmd5, '') <> '' OR coalesce(androididmd5, '') <> '' OR coalesce(idfamd5, '') <> '' OR coalesce(imeisha1, '') <> '' OR coalesce(macsha1, '') <> '' OR coalesce(openudidsha1, '') <> '' OR coalesce(androididsha1, '') <> '' OR coalesce(idfasha1, '') <> ''
),
cells_pt AS (
  SELECT l.*, CASE WHEN regexp_full_match(coalesce(lat, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plat, CASE WHEN regexp_full_match(coalesce(long, ''), '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS plon FROM ev l WHERE l.user_id IS NOT NULL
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
x AS (SELECT c.user_id, unnest(a.areas) AS tag FROM cells c JOIN area_cells a ON c.geohash = a.geohash)
SELECT user_id, tag, count(*) AS weight FROM x GROUP BY user_id, tag
