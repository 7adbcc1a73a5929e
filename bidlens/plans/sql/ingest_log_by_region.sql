-- Kept raw lines typed into the 85-column log, as stored by region (returned columns only).
WITH s AS (
  SELECT value, string_split(value, ',') AS p, length(value) AS l FROM raw_log_lines
),
f AS (
  SELECT value,
         CASE WHEN l > 0 AND len(p) > l THEN list_concat(p[1:l - 1], [array_to_string(p[l:], ',')])
              ELSE p END AS fields
  FROM s
),
typed AS (
  SELECT
    fields[1] AS sessionid,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[2] AS INTEGER), 0) ELSE 0 END AS advertisersid,
    CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[3] AS INTEGER), 0) ELSE 0 END AS adorderid,
    CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[4] AS INTEGER), 0) ELSE 0 END AS adcreativeid,
    CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[5] AS INTEGER), 0) ELSE 0 END AS adplatformproviderid,
    fields[6] AS sdkversion,
    fields[7] AS adplatformkey,
    CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[8] AS INTEGER), 0) ELSE 0 END AS putinmodeltype,
    CASE WHEN regexp_full_match(fields[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
    CASE WHEN regexp_full_match(fields[10], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adprice,
    CASE WHEN regexp_full_match(fields[11], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adppprice,
    fields[12] AS requestdate,
    fields[13] AS ip,
    fields[14] AS appid,
    fields[15] AS appname,
    fields[16] AS uuid,
    fields[17] AS device,
    CASE WHEN regexp_full_match(fields[18], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[18] AS INTEGER), 0) ELSE 0 END AS client,
    fields[19] AS osversion,
    fields[20] AS density,
    CASE WHEN regexp_full_match(fields[21], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[21] AS INTEGER), 0) ELSE 0 END AS pw,
    CASE WHEN regexp_full_match(fields[22], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[22] AS INTEGER), 0) ELSE 0 END AS ph,
    fields[23] AS long,
    fields[24] AS lat,
    fields[25] AS provincename,
    fields[26] AS cityname,
    CASE WHEN regexp_full_match(fields[27], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[27] AS INTEGER), 0) ELSE 0 END AS ispid,
    fields[28] AS ispname,
    CASE WHEN regexp_full_match(fields[29], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[29] AS INTEGER), 0) ELSE 0 END AS networkmannerid,
    fields[30] AS networkmannername,
    CASE WHEN regexp_full_match(fields[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[31] AS INTEGER), 0) ELSE 0 END AS iseffective,
    CASE WHEN regexp_full_match(fields[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[32] AS INTEGER), 0) ELSE 0 END AS isbilling,
    CASE WHEN regexp_full_match(fields[33], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[33] AS INTEGER), 0) ELSE 0 END AS adspacetype,
    fields[34] AS adspacetypename,
    CASE WHEN regexp_full_match(fields[35], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[35] AS INTEGER), 0) ELSE 0 END AS devicetype,
    CASE WHEN regexp_full_match(fields[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[36] AS INTEGER), 0) ELSE 0 END AS processnode,
    CASE WHEN regexp_full_match(fields[37], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[37] AS INTEGER), 0) ELSE 0 END AS apptype,
    fields[38] AS district,
    CASE WHEN regexp_full_match(fields[39], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[39] AS INTEGER), 0) ELSE 0 END AS paymode,
    CASE WHEN regexp_full_match(fields[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[40] AS INTEGER), 0) ELSE 0 END AS isbid,
    CASE WHEN regexp_full_match(fields[41], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS bidprice,
    CASE WHEN regexp_full_match(fields[42], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS winprice,
    CASE WHEN regexp_full_match(fields[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[43] AS INTEGER), 0) ELSE 0 END AS iswin,
    fields[44] AS cur,
    CASE WHEN regexp_full_match(fields[45], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS rate,
    CASE WHEN regexp_full_match(fields[46], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS cnywinprice,
    fields[47] AS imei,
    fields[48] AS mac,
    fields[49] AS idfa,
    fields[50] AS openudid,
    fields[51] AS androidid,
    fields[52] AS rtbprovince,
    fields[53] AS rtbcity,
    fields[54] AS rtbdistrict,
    fields[55] AS rtbstreet,
    fields[56] AS storeurl,
    fields[57] AS realip,
    CASE WHEN regexp_full_match(fields[58], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[58] AS INTEGER), 0) ELSE 0 END AS isqualityapp,
    CASE WHEN regexp_full_match(fields[59], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS bidfloor,
    CASE WHEN regexp_full_match(fields[60], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[60] AS INTEGER), 0) ELSE 0 END AS aw,
    CASE WHEN regexp_full_match(fields[61], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[61] AS INTEGER), 0) ELSE 0 END AS ah,
    fields[62] AS imeimd5,
    fields[63] AS macmd5,
    fields[64] AS idfamd5,
    fields[65] AS openudidmd5,
    fields[66] AS androididmd5,
    fields[67] AS imeisha1,
    fields[68] AS macsha1,
    fields[69] AS idfasha1,
    fields[70] AS openudidsha1,
    fields[71] AS androididsha1,
    fields[72] AS uuidunknow,
    fields[73] AS userid,
    CASE WHEN regexp_full_match(fields[74], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[74] AS INTEGER), 0) ELSE 0 END AS iptype,
    CASE WHEN regexp_full_match(fields[75], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS initbidprice,
    CASE WHEN regexp_full_match(fields[76], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adpayment,
    CASE WHEN regexp_full_match(fields[77], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS agentrate,
    CASE WHEN regexp_full_match(fields[78], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS lomarkrate,
    CASE WHEN regexp_full_match(fields[79], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(fields[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adxrate,
    fields[80] AS title,
    fields[81] AS keywords,
    fields[82] AS tagid,
    fields[83] AS callbackdate,
    fields[84] AS channelid,
    CASE WHEN regexp_full_match(fields[85], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(fields[85] AS INTEGER), 0) ELSE 0 END AS mediatype
  FROM f WHERE len(fields) = 85
)
SELECT sessionid, iswin, winprice, provincename, cityname, mediatype FROM typed
