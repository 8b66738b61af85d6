SELECT conversion_id, advertiser_id, url, calcindex, convday, right(calcindex, length(advertiser_id) + 2) AS eventid FROM conv_rules WHERE status = 1 AND calcindex LIKE 'CL%'
