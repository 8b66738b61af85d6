SELECT 'snapshot-0001' AS snapshot_id, * FROM conv_rules WHERE status = 1
