-- Per province: events, events with a cell, events whose cell has business areas.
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
)
SELECT c.provincename, count(*) AS events, count(c.geohash) AS located,
  count(*) FILTER (WHERE len(a.areas) > 0) AS resolved
FROM cells c LEFT JOIN area_cells a ON c.geohash = a.geohash
GROUP BY c.provincename
