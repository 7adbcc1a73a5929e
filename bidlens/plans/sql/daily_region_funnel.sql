-- Funnel metrics per request day, province and city.
SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN substr(requestdate, 1, 10) END AS day,
  provincename, cityname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND coalesce(adorderid, 0) <> 0) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) ELSE 0 END) / 1000.0 AS win_spend,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0) ELSE 0 END) / 1000.0 AS ad_cost
FROM ad_log
GROUP BY 1, 2, 3
