-- Funnel counts with win rate, click rate and cost per click per resolved app name.
WITH entries AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname, max(line_no) AS line_no
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dictionary)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
named AS (
  SELECT l.*,
         CASE WHEN regexp_matches(coalesce(l.appname, ''), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}]')
              THEN l.appname ELSE coalesce(e.appname, l.appid) END AS app
  FROM ad_log l LEFT JOIN entries e ON l.appid = e.appid
),
m AS (
  SELECT app AS appname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND coalesce(adorderid, 0) <> 0) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) ELSE 0 END) / 1000.0 AS win_spend,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(adpayment, 0) ELSE 0 END) / 1000.0 AS ad_cost
  FROM named GROUP BY app
)
SELECT appname, bids, wins, impressions, clicks, ad_cost,
  CASE WHEN bids <> 0 THEN wins / bids END AS win_rate,
  CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_rate,
  CASE WHEN clicks <> 0 THEN ad_cost / clicks END AS cost_per_click
FROM m
