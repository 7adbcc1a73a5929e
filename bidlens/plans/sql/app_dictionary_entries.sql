-- One name per app id from the tab-separated dictionary; the last line wins.
WITH entries AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname, max(line_no) AS line_no
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dictionary)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT appid, appname, line_no FROM entries
