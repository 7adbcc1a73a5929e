-- Sessions logged more than once, with copies and distinct row variants.
WITH v AS (SELECT DISTINCT * FROM ad_log)
SELECT c.sessionid, c.copies, (SELECT count(*) FROM v WHERE v.sessionid = c.sessionid) AS variants
FROM (SELECT sessionid, count(*) AS copies FROM ad_log GROUP BY sessionid HAVING count(*) >= 2) c
