-- Run 1 monthly donor panel.
WITH g AS (
  SELECT gift_id, any_value(constituent_id) AS donor_id, any_value("date") AS gift_ts, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id),
nz AS (SELECT * FROM g WHERE donor_id IS NOT NULL AND amount IS DISTINCT FROM 0),
excluded AS (SELECT DISTINCT donor_id FROM nz WHERE gift_type IS NULL OR NOT regexp_matches(gift_type, 'Donation', 'i')),
clean AS (SELECT *, year(gift_ts) * 12 + month(gift_ts) - 1 AS m FROM nz
          WHERE donor_id NOT IN (SELECT donor_id FROM excluded) AND gift_ts < TIMESTAMP '2025-07-01'),
tot AS (SELECT donor_id, m, count(amount) AS n, coalesce(sum(amount), 0) AS total, max(gift_ts) AS last_ts
        FROM clean GROUP BY donor_id, m),
lim AS (SELECT max(m) AS last_m FROM tot),
firsts AS (SELECT donor_id, min(m) AS first_m FROM tot GROUP BY donor_id),
grid AS (SELECT donor_id, first_m, unnest(range(first_m, last_m + 2)) AS m FROM firsts, lim),
snap AS (
  SELECT grid.donor_id, grid.m, grid.first_m, t.donor_id IS NOT NULL AS gave,
         CAST(floor(date_diff('day', CAST(max(t.last_ts) OVER w_run AS DATE),
                    last_day(make_date(grid.m // 12, grid.m % 12 + 1, 1))) / 30) AS BIGINT) AS recency,
         CAST(coalesce(sum(t.n) OVER w_look, 0) AS BIGINT) AS frequency,
         sum(t.total * t.n) OVER w_look AS money
  FROM grid LEFT JOIN tot t ON t.donor_id = grid.donor_id AND t.m = grid.m
  WINDOW w_run AS (PARTITION BY grid.donor_id ORDER BY grid.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_look AS (PARTITION BY grid.donor_id ORDER BY grid.m RANGE BETWEEN 59 PRECEDING AND CURRENT ROW)),
rfm AS (SELECT donor_id, m, first_m, gave, recency, frequency,
               CASE WHEN frequency > 0 THEN CAST(money AS DOUBLE) / frequency ELSE 0.0 END AS monetary FROM snap),
ac AS (SELECT constituent_id AS donor_id, year("date") * 12 + month("date") - 1 AS m, count(*) AS contacts
       FROM (SELECT DISTINCT constituent_id, "date", appeal, channel FROM appeal_log) GROUP BY 1, 2),
lagged AS (
  SELECT donor_id, m, first_m, gave,
         lag(recency) OVER w AS recency, lag(frequency) OVER w AS frequency, lag(monetary) OVER w AS monetary
  FROM rfm WINDOW w AS (PARTITION BY donor_id ORDER BY m)),
panel AS (
  SELECT l.donor_id, l.m, make_date(l.m // 12, l.m % 12 + 1, 1) AS period,
         CAST(list_extract([0,1,2,3,2,1,0,-1,-2,-3,-2,-1], l.m % 12 + 1) AS DOUBLE) AS season_1,
         CAST(list_extract([3,2,1,0,-1,-2,-3,-2,-1,0,1,2], l.m % 12 + 1) AS DOUBLE) AS season_2,
         l.recency, l.frequency, l.monetary,
         CAST(coalesce(cur.contacts, 0) AS BIGINT) AS contacts,
         coalesce((SELECT sum(a.contacts * pow(0.9, l.m - a.m)) FROM ac a
                   WHERE a.donor_id = l.donor_id AND a.m > l.first_m AND a.m <= l.m), 0.0) AS exposure,
         CASE WHEN l.m = (SELECT last_m FROM lim) + 1 THEN NULL WHEN l.gave THEN 1 ELSE 0 END AS label
  FROM lagged l LEFT JOIN ac cur ON cur.donor_id = l.donor_id AND cur.m = l.m
  WHERE l.m > l.first_m)
SELECT donor_id, period, season_1, season_2, recency, frequency, monetary, contacts, exposure, label FROM panel
