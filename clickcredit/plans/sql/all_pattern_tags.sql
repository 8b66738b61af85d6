WITH pv AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM pageviews),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
m AS (SELECT e.rid, r.url AS pattern, r.convday, strlen(r.url) AS nb FROM pv e JOIN rules_ok r ON r.kind = 'PV' AND r.advertiser_id = e.adid AND e.url IS NOT NULL AND regexp_full_match(e.url, r.url))
SELECT e.conv_date, e.ip, e.ua, e.url, e.uid, e.sid, e.RequestFileName, e.adid, e.dt, e.hr, d.pattern FROM pv e JOIN (SELECT DISTINCT rid, pattern FROM m) d ON d.rid = e.rid
