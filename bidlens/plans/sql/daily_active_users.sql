-- Distinct identified users and events per request day and province.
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
)
SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(requestdate, 1, 10) END AS day,
  provincename, count(DISTINCT user_id) AS users, count(*) AS events
FROM ev WHERE user_id IS NOT NULL
GROUP BY 1, 2
