SELECT visit_date, ip, ua, ref, uid, adid, iid, lp, location, keyword, dt, hr FROM touches WHERE dt >= '20240502'
