SELECT conv_date, ip, ua, url, uid, sid, RequestFileName, adid, dt, hr FROM pageviews WHERE url IS NOT NULL
