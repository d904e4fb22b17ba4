-- Window, row and padding counts of run 1's training and deployment windows.
WITH t AS (@training_windows@), d AS (@deployment_windows@)
SELECT 'train' AS kind, count(DISTINCT (donor_id, window_id)) AS windows, count(*) AS "rows",
       count(*) FILTER (WHERE is_padded = 1) AS padded,
       100.0 * count(*) FILTER (WHERE is_padded = 1) / count(*) AS padded_pct FROM t
UNION ALL
SELECT 'deploy', count(DISTINCT donor_id), count(*), count(*) FILTER (WHERE is_padded = 1),
       100.0 * count(*) FILTER (WHERE is_padded = 1) / count(*) FROM d
