-- Every ledger gift's amount: '$' and ',' removed, read as decimal.
SELECT gift_id, CAST(replace(replace(any_value(amount), '$', ''), ',', '') AS DECIMAL(18,2)) AS amount
FROM gift_ledger GROUP BY gift_id
