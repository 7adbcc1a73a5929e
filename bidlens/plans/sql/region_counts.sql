-- Row count per (provincename, cityname).
SELECT provincename, cityname, count(*) AS ct FROM ad_log GROUP BY provincename, cityname
