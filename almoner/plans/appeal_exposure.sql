-- Decayed exposure of every constituent from its first appeal month to the last appealed month.
WITH ac AS (SELECT constituent_id, year("date") * 12 + month("date") - 1 AS m, count(*) AS contacts
            FROM (SELECT DISTINCT constituent_id, "date", appeal, channel FROM appeal_log) GROUP BY 1, 2),
lim AS (SELECT max(m) AS last_m FROM ac),
grid AS (SELECT constituent_id, unnest(range(min(m), (SELECT last_m FROM lim) + 1)) AS m FROM ac GROUP BY constituent_id)
SELECT g.constituent_id, make_date(g.m // 12, g.m % 12 + 1, 1) AS period,
       CAST(coalesce(cur.contacts, 0) AS BIGINT) AS contacts,
       (SELECT sum(a.contacts * pow(0.9, g.m - a.m)) FROM ac a WHERE a.constituent_id = g.constituent_id AND a.m <= g.m) AS exposure
FROM grid g LEFT JOIN ac cur ON cur.constituent_id = g.constituent_id AND cur.m = g.m
