WITH oe AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts, CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR regexp_full_match(price, 'NaN|[+-]?Infinity') THEN TRY_CAST(price AS DOUBLE) END AS price_num FROM order_events),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
m AS (SELECT e.rid, r.url AS pattern, r.convday, strlen(r.url) AS nb FROM oe e JOIN rules_ok r ON r.kind = 'CV' AND r.advertiser_id = e.adid AND e.url IS NOT NULL AND regexp_full_match(e.url, r.url)),
win AS (SELECT rid, pattern FROM (SELECT rid, pattern, row_number() OVER (PARTITION BY rid ORDER BY convday ASC NULLS LAST, nb DESC, pattern) AS rk FROM m) WHERE rk = 1),
att AS (SELECT e.*, w.pattern, r.conversion_id, r.conversion_name, r.convday, r.original_url AS rule_url FROM oe e JOIN win w ON w.rid = e.rid JOIN rules_ok r ON r.kind = 'CV' AND r.url = w.pattern AND r.advertiser_id = e.adid)
SELECT conv_date, ip, url, uid, sid, adid, order_number, product_number, product_name, price, dt, hr, pattern, conversion_id, conversion_name, convday, rule_url FROM att
