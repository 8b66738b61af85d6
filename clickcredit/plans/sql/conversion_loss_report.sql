WITH tk AS (SELECT * FROM (SELECT adid, uid, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM touches) WHERE visit_ts IS NOT NULL),
logs AS (SELECT 'pageviews' AS log, conv_date, adid, uid, url, NULL AS eventid, dt FROM pageviews
  UNION ALL SELECT 'site_clicks', conv_date, adid, uid, url, eventid, dt FROM site_clicks UNION ALL SELECT 'order_events', conv_date, adid, uid, url, NULL, dt FROM order_events),
ev AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM logs),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
hits AS (SELECT DISTINCT e.rid, CASE r.kind WHEN 'click' THEN 'cl' ELSE lower(r.kind) END AS kind FROM ev e JOIN rules_ok r ON r.advertiser_id = e.adid AND e.url IS NOT NULL AND regexp_full_match(e.url, r.url)
  AND ((e.log = 'pageviews' AND r.kind IN ('PV', 'UV')) OR (e.log = 'order_events' AND r.kind = 'CV') OR (e.log = 'site_clicks' AND r.kind = 'click' AND e.eventid = r.rule_eventid))),
seen AS (SELECT h.kind, h.rid, any_value(e.dt) AS dt, any_value(e.adid) AS adid, any_value(e.uid) AS uid, any_value(e.conv_ts) AS conv_ts, count(t.adid) AS clicks, max(t.visit_ts) FILTER (t.visit_ts < e.conv_ts) AS last_ts
  FROM hits h JOIN ev e ON e.rid = h.rid LEFT JOIN tk t ON t.adid = e.adid AND t.uid = e.uid GROUP BY h.kind, h.rid)
SELECT kind, dt, adid, CASE WHEN conv_ts IS NULL THEN 'bad_time' WHEN uid IS NULL THEN 'no_visitor' WHEN clicks = 0 THEN 'no_click' WHEN last_ts IS NULL THEN 'no_earlier_click'
  WHEN conv_ts::DATE - last_ts::DATE > 1 THEN 'click_too_old' ELSE 'credited' END AS outcome, count(*) AS events FROM seen GROUP BY ALL
