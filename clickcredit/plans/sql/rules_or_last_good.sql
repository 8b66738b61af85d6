WITH snaps AS (SELECT DISTINCT snapshot FROM rule_dumps),
grid AS (SELECT s.snapshot, k.kind FROM snaps s, (VALUES ('pv'), ('uv'), ('cv'), ('click')) k(kind)),
cnt AS (SELECT snapshot, kind, count(*) AS n FROM rule_dumps GROUP BY snapshot, kind),
ch AS (SELECT g.snapshot, g.kind, coalesce((SELECT max(g2.snapshot) FROM grid g2 JOIN cnt c2 ON c2.snapshot = g2.snapshot AND c2.kind = g2.kind WHERE g2.kind = g.kind AND g2.snapshot <= g.snapshot AND c2.n >= 2), g.snapshot) AS source FROM grid g)
SELECT ch.snapshot, ch.kind, d.packed, d.convday, ch.source FROM ch JOIN rule_dumps d ON d.snapshot = ch.source AND d.kind = ch.kind
