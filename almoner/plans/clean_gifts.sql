-- Run 1's analysis gifts: nonzero, donor not excluded, before 2025-07-01.
WITH g AS (
  SELECT gift_id, any_value(constituent_id) AS donor_id, any_value("date") AS gift_ts, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id),
nz AS (SELECT * FROM g WHERE donor_id IS NOT NULL AND amount IS DISTINCT FROM 0),
excluded AS (SELECT DISTINCT donor_id FROM nz WHERE gift_type IS NULL OR NOT regexp_matches(gift_type, 'Donation', 'i'))
SELECT gift_id, donor_id, gift_ts, CAST(date_trunc('month', gift_ts) AS DATE) AS period, amount, gift_type
FROM nz WHERE donor_id NOT IN (SELECT donor_id FROM excluded) AND gift_ts < TIMESTAMP '2025-07-01'
