-- Events per province by operating-system, network and carrier code.
SELECT provincename,
  CASE client WHEN 1 THEN 'D0001001' WHEN 2 THEN 'D0001002' WHEN 3 THEN 'D0001003' ELSE 'D0001004' END AS os_code,
  CASE networkmannername WHEN 'WIFI' THEN 'D00020001 ' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003'
       WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS network_code,
  CASE ispname WHEN '移动' THEN 'D0001001' WHEN '联通' THEN 'D0001002' WHEN '电信' THEN 'D0001003' ELSE 'D0001004' END AS carrier_code,
  count(*) AS events
FROM ad_log
GROUP BY 1, 2, 3, 4
