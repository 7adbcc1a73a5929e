-- Empty and unparseable fields per numeric column among kept raw lines.
WITH s AS (
  SELECT value, string_split(value, ',') AS p, length(value) AS l FROM raw_log_lines
),
f AS (
  SELECT value,
         CASE WHEN l > 0 AND len(p) > l THEN list_concat(p[1:l - 1], [array_to_string(p[l:], ',')])
              ELSE p END AS fields
  FROM s
),
k AS (SELECT fields FROM f WHERE len(fields) = 85)
  SELECT 'advertisersid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[2] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[2] <> '' AND NOT (regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adorderid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[3] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[3] <> '' AND NOT (regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adcreativeid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[4] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[4] <> '' AND NOT (regexp_full_match(fields[4], '[+-]?[0-9]+') AND TRY_CAST(fields[4] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adplatformproviderid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[5] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[5] <> '' AND NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND TRY_CAST(fields[5] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'putinmodeltype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[8] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[8] <> '' AND NOT (regexp_full_match(fields[8], '[+-]?[0-9]+') AND TRY_CAST(fields[8] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'requestmode' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[9] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[9] <> '' AND NOT (regexp_full_match(fields[9], '[+-]?[0-9]+') AND TRY_CAST(fields[9] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[10] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[10] <> '' AND NOT (regexp_full_match(fields[10], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adppprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[11] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[11] <> '' AND NOT (regexp_full_match(fields[11], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'client' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[18] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[18] <> '' AND NOT (regexp_full_match(fields[18], '[+-]?[0-9]+') AND TRY_CAST(fields[18] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'pw' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[21] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[21] <> '' AND NOT (regexp_full_match(fields[21], '[+-]?[0-9]+') AND TRY_CAST(fields[21] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'ph' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[22] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[22] <> '' AND NOT (regexp_full_match(fields[22], '[+-]?[0-9]+') AND TRY_CAST(fields[22] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'ispid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[27] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[27] <> '' AND NOT (regexp_full_match(fields[27], '[+-]?[0-9]+') AND TRY_CAST(fields[27] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'networkmannerid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[29] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[29] <> '' AND NOT (regexp_full_match(fields[29], '[+-]?[0-9]+') AND TRY_CAST(fields[29] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'iseffective' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[31] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[31] <> '' AND NOT (regexp_full_match(fields[31], '[+-]?[0-9]+') AND TRY_CAST(fields[31] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'isbilling' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[32] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[32] <> '' AND NOT (regexp_full_match(fields[32], '[+-]?[0-9]+') AND TRY_CAST(fields[32] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adspacetype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[33] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[33] <> '' AND NOT (regexp_full_match(fields[33], '[+-]?[0-9]+') AND TRY_CAST(fields[33] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'devicetype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[35] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[35] <> '' AND NOT (regexp_full_match(fields[35], '[+-]?[0-9]+') AND TRY_CAST(fields[35] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'processnode' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[36] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[36] <> '' AND NOT (regexp_full_match(fields[36], '[+-]?[0-9]+') AND TRY_CAST(fields[36] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'apptype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[37] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[37] <> '' AND NOT (regexp_full_match(fields[37], '[+-]?[0-9]+') AND TRY_CAST(fields[37] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'paymode' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[39] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[39] <> '' AND NOT (regexp_full_match(fields[39], '[+-]?[0-9]+') AND TRY_CAST(fields[39] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'isbid' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[40] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[40] <> '' AND NOT (regexp_full_match(fields[40], '[+-]?[0-9]+') AND TRY_CAST(fields[40] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'bidprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[41] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[41] <> '' AND NOT (regexp_full_match(fields[41], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'winprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[42] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[42] <> '' AND NOT (regexp_full_match(fields[42], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'iswin' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[43] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[43] <> '' AND NOT (regexp_full_match(fields[43], '[+-]?[0-9]+') AND TRY_CAST(fields[43] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'rate' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[45] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[45] <> '' AND NOT (regexp_full_match(fields[45], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'cnywinprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[46] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[46] <> '' AND NOT (regexp_full_match(fields[46], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'isqualityapp' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[58] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[58] <> '' AND NOT (regexp_full_match(fields[58], '[+-]?[0-9]+') AND TRY_CAST(fields[58] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'bidfloor' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[59] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[59] <> '' AND NOT (regexp_full_match(fields[59], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'aw' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[60] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[60] <> '' AND NOT (regexp_full_match(fields[60], '[+-]?[0-9]+') AND TRY_CAST(fields[60] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'ah' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[61] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[61] <> '' AND NOT (regexp_full_match(fields[61], '[+-]?[0-9]+') AND TRY_CAST(fields[61] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'iptype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[74] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[74] <> '' AND NOT (regexp_full_match(fields[74], '[+-]?[0-9]+') AND TRY_CAST(fields[74] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
UNION ALL
  SELECT 'initbidprice' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[75] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[75] <> '' AND NOT (regexp_full_match(fields[75], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adpayment' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[76] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[76] <> '' AND NOT (regexp_full_match(fields[76], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'agentrate' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[77] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[77] <> '' AND NOT (regexp_full_match(fields[77], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'lomarkrate' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[78] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[78] <> '' AND NOT (regexp_full_match(fields[78], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'adxrate' AS column_name, 'double' AS column_type,
         count(*) FILTER (WHERE fields[79] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[79] <> '' AND NOT (regexp_full_match(fields[79], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'))) AS bad_fields
  FROM k
UNION ALL
  SELECT 'mediatype' AS column_name, 'int' AS column_type,
         count(*) FILTER (WHERE fields[85] = '') AS empty_fields,
         count(*) FILTER (WHERE fields[85] <> '' AND NOT (regexp_full_match(fields[85], '[+-]?[0-9]+') AND TRY_CAST(fields[85] AS INTEGER) IS NOT NULL)) AS bad_fields
  FROM k
