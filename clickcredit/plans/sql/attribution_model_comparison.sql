WITH oe AS (SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(conv_date, '[0-9]{14}') THEN try_strptime(conv_date, '%Y%m%d%H%M%S') END AS conv_ts, CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR regexp_full_match(price, 'NaN|[+-]?Infinity') THEN TRY_CAST(price AS DOUBLE) END AS price_num FROM order_events),
rules_ok AS (SELECT *, CASE WHEN calcindex LIKE 'CL%' THEN 'click' ELSE calcindex END AS kind, CASE WHEN calcindex LIKE 'CL%' THEN right(calcindex, length(advertiser_id) + 2) END AS rule_eventid FROM conv_rules WHERE status = 1 AND url IS NOT NULL AND TRY(regexp_full_match('', url)) IS NOT NULL),
m AS (SELECT e.rid, r.url AS pattern, r.convday, strlen(r.url) AS nb FROM oe e JOIN rules_ok r ON r.kind = 'CV' AND r.advertiser_id = e.adid AND e.url IS NOT NULL AND regexp_full_match(e.url, r.url)),
win AS (SELECT rid, pattern FROM (SELECT rid, pattern, row_number() OVER (PARTITION BY rid ORDER BY convday ASC NULLS LAST, nb DESC, pattern) AS rk FROM m) WHERE rk = 1),
att AS (SELECT e.*, w.pattern, r.conversion_id, r.conversion_name, r.convday, r.original_url AS rule_url FROM oe e JOIN win w ON w.rid = e.rid JOIN rules_ok r ON r.kind = 'CV' AND r.url = w.pattern AND r.advertiser_id = e.adid),
o AS (SELECT adid, uid, order_number, min(conv_ts) AS t FROM att WHERE adid IS NOT NULL AND uid IS NOT NULL AND order_number IS NOT NULL GROUP BY ALL HAVING t IS NOT NULL),
tk AS (SELECT row_number() OVER () AS tid, adid, uid, nullif(lower(regexp_extract(ref, '^(?i:https?)://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)', 1)), '') AS source, CASE WHEN regexp_full_match(visit_date, '[0-9]{14}') THEN try_strptime(visit_date, '%Y%m%d%H%M%S') END AS v FROM (SELECT DISTINCT * FROM touches)),
p AS (SELECT o.adid, o.uid, o.order_number, tk.source, tk.v, min(tk.v) OVER w AS first_v, max(tk.v) OVER w AS last_v, count(*) OVER w AS n FROM o JOIN tk ON tk.adid = o.adid AND tk.uid = o.uid AND tk.v < o.t AND o.t::DATE - tk.v::DATE <= 30 WINDOW w AS (PARTITION BY o.adid, o.uid, o.order_number)),
q AS (SELECT *, count(*) FILTER (v = first_v) OVER w AS n_first, count(*) FILTER (v = last_v) OVER w AS n_last FROM p WINDOW w AS (PARTITION BY adid, uid, order_number))
SELECT adid, source, sum(CASE WHEN v = last_v THEN 1.0::DOUBLE / n_last ELSE 0 END) AS last_click, sum(CASE WHEN v = first_v THEN 1.0::DOUBLE / n_first ELSE 0 END) AS first_click, sum(1.0::DOUBLE / n) AS linear FROM q GROUP BY adid, source
