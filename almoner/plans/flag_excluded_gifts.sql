-- Per run and nonzero gift: does the type rule flag the gift's donor?
WITH g AS (
  SELECT gift_id, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id)
SELECT r.run_id, g.gift_id,
       CASE WHEN g.gift_type IS NULL THEN r.exclude_nans
            ELSE regexp_matches(g.gift_type, r.type_pattern, 'i') = r.match_pattern END AS flagged
FROM g, run_config r
WHERE g.amount IS DISTINCT FROM 0
