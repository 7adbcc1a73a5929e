-- Raw lines without exactly 85 fields, with their field count.
WITH s AS (
  SELECT value, string_split(value, ',') AS p, length(value) AS l FROM raw_log_lines
),
f AS (
  SELECT value,
         CASE WHEN l > 0 AND len(p) > l THEN list_concat(p[1:l - 1], [array_to_string(p[l:], ',')])
              ELSE p END AS fields
  FROM s
)
SELECT value, CAST(len(fields) AS INTEGER) AS field_count FROM f WHERE len(fields) <> 85
