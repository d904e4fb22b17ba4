-- Run 1 active donors: clean gift months plus later eligible dated gifts of the same donors.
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
firsts AS (SELECT donor_id, min(m) AS first_m FROM tot GROUP BY donor_id)
SELECT DISTINCT CAST(date_trunc('month', gift_ts) AS DATE) AS period, donor_id FROM nz
WHERE donor_id IN (SELECT donor_id FROM firsts) AND gift_ts IS NOT NULL
