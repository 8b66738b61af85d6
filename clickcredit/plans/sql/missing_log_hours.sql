WITH grid AS (SELECT strftime(h, '%Y%m%d') AS dt, hour(h)::INTEGER AS hr FROM (SELECT unnest(range(TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2024-06-01 00:00:00', INTERVAL 1 HOUR)) AS h))
SELECT 'pageviews' AS source, g.dt, g.hr FROM grid g WHERE NOT EXISTS (SELECT 1 FROM pageviews x WHERE x.dt = g.dt AND x.hr = g.hr) UNION ALL SELECT 'site_clicks' AS source, g.dt, g.hr FROM grid g WHERE NOT EXISTS (SELECT 1 FROM site_clicks x WHERE x.dt = g.dt AND x.hr = g.hr) UNION ALL SELECT 'order_events' AS source, g.dt, g.hr FROM grid g WHERE NOT EXISTS (SELECT 1 FROM order_events x WHERE x.dt = g.dt AND x.hr = g.hr) UNION ALL SELECT 'touches' AS source, g.dt, g.hr FROM grid g WHERE NOT EXISTS (SELECT 1 FROM touches x WHERE x.dt = g.dt AND x.hr = g.hr)
