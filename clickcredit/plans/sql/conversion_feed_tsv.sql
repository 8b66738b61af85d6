SELECT concat_ws(chr(9), coalesce(regexp_replace(conv_date::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(original_url::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(visit_date::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(conv_url::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(conversion_name::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(conversion_id::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(refer::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(keyword::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(iid::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(lp::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(ip::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(location::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(adid::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(uid::VARCHAR, '[\t\r\n]', ' ', 'g'), ''), coalesce(regexp_replace(ua::VARCHAR, '[\t\r\n]', ' ', 'g'), '')) AS line FROM (WITH pv AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts FROM pageviews),
tk AS (SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS visit_ts FROM touches),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
m AS (SELECT e.rid, r.url AS pattern, r.convday, strlen(r.url) AS nb FROM pv e JOIN rules_ok r ON r.kind = 'PV' AND r.advertiser_id = e.adid AND e.url IS NOT NULL AND regexp_full_match(e.url, r.url)),
win AS (SELECT rid, pattern FROM (SELECT rid, pattern, row_number() OVER (PARTITION BY rid ORDER BY convday ASC NULLS LAST, nb DESC, pattern) AS rk FROM m) WHERE rk = 1),
att AS (SELECT e.*, w.pattern, r.conversion_id, r.conversion_name, r.convday, r.original_url AS rule_url FROM pv e JOIN win w ON w.rid = e.rid JOIN rules_ok r ON r.kind = 'PV' AND r.url = w.pattern AND r.advertiser_id = e.adid),
cand AS (SELECT a.adid, a.uid, a.conv_ts, max(t.visit_ts) AS last_ts FROM (SELECT DISTINCT adid, uid, conv_ts FROM att WHERE adid IS NOT NULL AND uid IS NOT NULL AND conv_ts IS NOT NULL) a JOIN tk t ON t.adid = a.adid AND t.uid = a.uid AND t.visit_ts < a.conv_ts GROUP BY a.adid, a.uid, a.conv_ts), cred AS (SELECT s.*, t.visit_ts, t.iid, t.ua AS touch_ua, t.ref, t.lp, t.keyword, t.ip AS touch_ip, t.location AS touch_location FROM att s JOIN cand c ON c.adid = s.adid AND c.uid = s.uid AND c.conv_ts = s.conv_ts JOIN tk t ON t.adid = s.adid AND t.uid = s.uid AND t.visit_ts = c.last_ts),
lb AS (SELECT * FROM cred WHERE conv_ts::DATE - visit_ts::DATE <= 1),
loc AS (SELECT s.*, g.country, g.province, g.city, '(' || g.country || ',' || g.province || ',' || g.city || ')' AS location FROM (SELECT x.*, CASE WHEN regexp_full_match(x.ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})') AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) <= 255 AND TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) <= 255 THEN TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 1) AS BIGINT) * 16777216 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 2) AS BIGINT) * 65536 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 3) AS BIGINT) * 256 + TRY_CAST(regexp_extract(x.ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', 4) AS BIGINT) END AS ip_value FROM lb x) s LEFT JOIN ip_ranges r ON s.ip_value BETWEEN r.ip_start AND r.ip_end LEFT JOIN geo_names g ON g.country_id = r.country_id AND g.province_id = r.province_id AND g.city_id = r.city_id)
SELECT strftime(conv_ts, '%Y-%m-%d %H:%M:%S') AS conv_date, url AS original_url, strftime(visit_ts, '%Y-%m-%d %H:%M:%S') AS visit_date, rule_url AS conv_url, conversion_name, conversion_id, ref AS refer, keyword, iid, lp, ip, location, adid, uid, touch_ua AS ua FROM loc)
