-- Stored profile weights per user and tag over all days, with the number of days.
WITH p AS (
  SELECT user_id, day, unnest(CASE WHEN tags = '' THEN [] ELSE
    string_split(regexp_replace(regexp_replace(tags, '^\(', ''), '\)$', ''), '),(') END) AS piece
  FROM profile_store
)
SELECT user_id, regexp_extract(piece, '(?s)^(.*),([^,]*)$', 1) AS tag,
  sum(TRY_CAST(regexp_extract(piece, '(?s)^(.*),([^,]*)$', 2) AS BIGINT)) AS weight,
  count(DISTINCT day) AS days
FROM p GROUP BY 1, 2
