-- Run 1 training windows stacked into feature matrices and label vectors.
SELECT donor_id, window_id,
       list([season_1, season_2, recency, frequency, monetary, exposure, is_padded, recent_gift]::DOUBLE[]
            ORDER BY pos) AS x,
       list(label ORDER BY pos) AS y
FROM (@training_windows@) GROUP BY donor_id, window_id
