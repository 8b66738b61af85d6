SELECT * FROM conv_rules WHERE status = 1 AND calcindex IN ('PV', 'UV')
