-- Donors with a gift flagged by run 1's type rule, any date.
WITH g AS (
  SELECT gift_id, any_value(constituent_id) AS donor_id, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id),
nz AS (SELECT * FROM g WHERE donor_id IS NOT NULL AND amount IS DISTINCT FROM 0)
SELECT donor_id,
       count(*) FILTER (WHERE gift_type IS NULL OR NOT regexp_matches(gift_type, 'Donation', 'i')) AS flagged_gifts,
       count(*) AS gifts
FROM nz GROUP BY donor_id
HAVING count(*) FILTER (WHERE gift_type IS NULL OR NOT regexp_matches(gift_type, 'Donation', 'i')) > 0
