SELECT snapshot, kind, packed, CASE WHEN NOT has_adv THEN NULL WHEN kind = 'click' THEN CASE WHEN strpos(head, '}{') > 0 THEN left(head, length(head) - length(string_split(head, '}{')[-1]) - 2) END ELSE head END AS pattern, CASE WHEN has_adv AND kind = 'click' AND strpos(head, '}{') > 0 THEN string_split(head, '}{')[-1] END AS eventid, CASE WHEN has_adv THEN advertiser_id END AS advertiser_id, convday FROM (SELECT *, left(packed, length(packed) - length(advertiser_id) - 2) AS head FROM (SELECT *, strpos(packed, '{}') > 0 AS has_adv, string_split(packed, '{}')[-1] AS advertiser_id FROM rule_dumps))
