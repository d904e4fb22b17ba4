-- Distinct donors at each cleaning stage of run 1.
WITH g AS (
  SELECT gift_id, any_value(constituent_id) AS donor_id, any_value("date") AS gift_ts, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id),
nz AS (SELECT * FROM g WHERE donor_id IS NOT NULL AND amount IS DISTINCT FROM 0),
excluded AS (SELECT DISTINCT donor_id FROM nz WHERE gift_type IS NULL OR NOT regexp_matches(gift_type, 'Donation', 'i')),
kept AS (SELECT * FROM nz WHERE donor_id NOT IN (SELECT donor_id FROM excluded)),
c AS (
  SELECT (SELECT count(DISTINCT constituent_id) FROM gift_ledger) AS raw,
         (SELECT count(DISTINCT donor_id) FROM nz) AS nonzero,
         (SELECT count(DISTINCT donor_id) FROM kept) AS eligible,
         (SELECT count(*) FROM (SELECT donor_id FROM kept GROUP BY donor_id HAVING count(*) = 1)) AS one_off,
         (SELECT count(DISTINCT donor_id) FROM kept WHERE gift_ts < TIMESTAMP '2025-07-01') AS in_history)
SELECT 'raw' AS stage, raw AS donors, CAST(NULL AS BIGINT) AS removed FROM c
UNION ALL SELECT 'nonzero', nonzero, raw - nonzero FROM c
UNION ALL SELECT 'eligible', eligible, nonzero - eligible FROM c
UNION ALL SELECT 'one_off', one_off, NULL FROM c
UNION ALL SELECT 'in_history', in_history, eligible - in_history FROM c
