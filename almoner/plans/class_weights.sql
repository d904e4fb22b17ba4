-- Positive weight over all run 1 training window rows, padding as negatives.
WITH w AS (@training_windows@)
SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 0) * 1.0 / count(*) FILTER (WHERE label = 1) END AS positive_weight
FROM w
