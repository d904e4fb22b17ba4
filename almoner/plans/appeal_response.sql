-- Response to every appeal in its month, beside donors without an appeal in that month.
WITH panel AS (
@training_panel@
),
totals AS (
@period_totals@
),
sent AS (SELECT DISTINCT appeal, constituent_id AS donor_id, CAST(date_trunc('month', "date") AS DATE) AS period FROM appeal_log),
recipients AS (SELECT appeal, count(DISTINCT donor_id) AS recipients FROM sent GROUP BY appeal),
quiet AS (SELECT period, avg(label) AS quiet_rate FROM panel WHERE contacts = 0 GROUP BY period),
measured AS (
  SELECT appeal, count(*) AS donor_months, CAST(sum(label) AS BIGINT) AS gave, sum(totals.total) AS amount,
         avg(label) AS response_rate, avg(quiet_rate) AS expected_rate
  FROM sent JOIN panel USING (donor_id, period) LEFT JOIN totals USING (donor_id, period) LEFT JOIN quiet USING (period)
  GROUP BY appeal)
SELECT appeal, recipients, coalesce(donor_months, 0) AS donor_months, coalesce(gave, 0) AS gave,
       CAST(coalesce(amount, 0) AS DECIMAL(28,2)) AS amount, response_rate, expected_rate, response_rate - expected_rate AS lift
FROM recipients LEFT JOIN measured USING (appeal)
