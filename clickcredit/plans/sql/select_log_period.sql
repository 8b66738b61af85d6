SELECT conv_date, ip, ua, url, uid, sid, RequestFileName, adid, dt, hr FROM pageviews WHERE dt = '20240515' AND hr >= 10 AND hr < 13
