SELECT 'pageviews' AS source, 'conv_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE conv_date IS NULL) AS nulls, count(*) FILTER (WHERE conv_date IS NOT NULL AND NOT (regexp_full_match(conv_date, '[0-9]{14}') AND try_strptime(conv_date, '%Y%m%d%H%M%S') IS NOT NULL)) AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'ip' AS "column", count(*) AS rows, count(*) FILTER (WHERE ip IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'ua' AS "column", count(*) AS rows, count(*) FILTER (WHERE ua IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'url' AS "column", count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'uid' AS "column", count(*) AS rows, count(*) FILTER (WHERE uid IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'sid' AS "column", count(*) AS rows, count(*) FILTER (WHERE sid IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'RequestFileName' AS "column", count(*) AS rows, count(*) FILTER (WHERE RequestFileName IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'adid' AS "column", count(*) AS rows, count(*) FILTER (WHERE adid IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'dt' AS "column", count(*) AS rows, count(*) FILTER (WHERE dt IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'pageviews' AS source, 'hr' AS "column", count(*) AS rows, count(*) FILTER (WHERE hr IS NULL) AS nulls, 0 AS failed_casts FROM pageviews UNION ALL SELECT 'site_clicks' AS source, 'conv_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE conv_date IS NULL) AS nulls, count(*) FILTER (WHERE conv_date IS NOT NULL AND NOT (regexp_full_match(conv_date, '[0-9]{14}') AND try_strptime(conv_date, '%Y%m%d%H%M%S') IS NOT NULL)) AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'ip' AS "column", count(*) AS rows, count(*) FILTER (WHERE ip IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'url' AS "column", count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'uid' AS "column", count(*) AS rows, count(*) FILTER (WHERE uid IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'sid' AS "column", count(*) AS rows, count(*) FILTER (WHERE sid IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'adid' AS "column", count(*) AS rows, count(*) FILTER (WHERE adid IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'eventid' AS "column", count(*) AS rows, count(*) FILTER (WHERE eventid IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'dt' AS "column", count(*) AS rows, count(*) FILTER (WHERE dt IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'site_clicks' AS source, 'hr' AS "column", count(*) AS rows, count(*) FILTER (WHERE hr IS NULL) AS nulls, 0 AS failed_casts FROM site_clicks UNION ALL SELECT 'order_events' AS source, 'conv_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE conv_date IS NULL) AS nulls, count(*) FILTER (WHERE conv_date IS NOT NULL AND NOT (regexp_full_match(conv_date, '[0-9]{14}') AND try_strptime(conv_date, '%Y%m%d%H%M%S') IS NOT NULL)) AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'ip' AS "column", count(*) AS rows, count(*) FILTER (WHERE ip IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'url' AS "column", count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'uid' AS "column", count(*) AS rows, count(*) FILTER (WHERE uid IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'sid' AS "column", count(*) AS rows, count(*) FILTER (WHERE sid IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'adid' AS "column", count(*) AS rows, count(*) FILTER (WHERE adid IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'order_number' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_number IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'product_number' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_number IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'product_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'price' AS "column", count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) FILTER (WHERE price IS NOT NULL AND NOT (regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR regexp_full_match(price, 'NaN|[+-]?Infinity'))) AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'dt' AS "column", count(*) AS rows, count(*) FILTER (WHERE dt IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'order_events' AS source, 'hr' AS "column", count(*) AS rows, count(*) FILTER (WHERE hr IS NULL) AS nulls, 0 AS failed_casts FROM order_events UNION ALL SELECT 'touches' AS source, 'visit_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE visit_date IS NULL) AS nulls, count(*) FILTER (WHERE visit_date IS NOT NULL AND NOT (regexp_full_match(visit_date, '[0-9]{14}') AND try_strptime(visit_date, '%Y%m%d%H%M%S') IS NOT NULL)) AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'ip' AS "column", count(*) AS rows, count(*) FILTER (WHERE ip IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'ua' AS "column", count(*) AS rows, count(*) FILTER (WHERE ua IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'ref' AS "column", count(*) AS rows, count(*) FILTER (WHERE ref IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'uid' AS "column", count(*) AS rows, count(*) FILTER (WHERE uid IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'adid' AS "column", count(*) AS rows, count(*) FILTER (WHERE adid IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'iid' AS "column", count(*) AS rows, count(*) FILTER (WHERE iid IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'lp' AS "column", count(*) AS rows, count(*) FILTER (WHERE lp IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'location' AS "column", count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'keyword' AS "column", count(*) AS rows, count(*) FILTER (WHERE keyword IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'dt' AS "column", count(*) AS rows, count(*) FILTER (WHERE dt IS NULL) AS nulls, 0 AS failed_casts FROM touches UNION ALL SELECT 'touches' AS source, 'hr' AS "column", count(*) AS rows, count(*) FILTER (WHERE hr IS NULL) AS nulls, 0 AS failed_casts FROM touches
