WITH sc AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM site_clicks),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
m AS (SELECT e.rid, r.url AS pattern, r.convday, strlen(r.url) AS nb FROM sc e JOIN rules_ok r ON r.kind = 'click' AND r.advertiser_id = e.adid AND e.url IS NOT NULL AND e.eventid = r.rule_eventid AND regexp_full_match(e.url, r.url))
SELECT conv_date, ip, url, uid, sid, adid, eventid, dt, hr FROM sc WHERE rid IN (SELECT rid FROM m)
