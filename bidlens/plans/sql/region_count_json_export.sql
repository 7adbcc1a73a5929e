-- Region row counts as read back from JSON folders: a null or '' key reads as ''.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, count(*) AS ct
FROM ad_log GROUP BY provincename, cityname
