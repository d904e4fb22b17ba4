-- Run 1 planning windows: last 13 real months and 11 projected months.
WITH p AS (SELECT *, year(period) * 12 + month(period) - 1 AS m FROM (@donor_panel@)),
b AS (SELECT *, max(m) OVER (PARTITION BY donor_id) AS lm, count(*) OVER (PARTITION BY donor_id) AS r FROM p),
real AS (SELECT donor_id, CAST(12 - (lm - m) AS INT) AS pos, period, season_1, season_2, recency, frequency,
                monetary, contacts, exposure, 0 AS is_padded, CASE WHEN recency = 0 THEN 1 ELSE 0 END AS recent_gift,
                label
         FROM b WHERE r >= 13 AND lm - m < 13),
proj AS (SELECT donor_id, m + k AS pm, CAST(12 + k AS INT) AS pos, recency + k AS recency, frequency, monetary
         FROM (SELECT *, unnest(range(1, 12)) AS k FROM b WHERE r >= 13 AND m = lm))
SELECT * FROM real
UNION ALL
SELECT donor_id, pos, make_date(CAST(pm // 12 AS INT), CAST(pm % 12 + 1 AS INT), 1),
       CAST(list_extract([0,1,2,3,2,1,0,-1,-2,-3,-2,-1], pm % 12 + 1) AS DOUBLE),
       CAST(list_extract([3,2,1,0,-1,-2,-3,-2,-1,0,1,2], pm % 12 + 1) AS DOUBLE),
       recency, frequency, monetary, 0, 0.0, 1, 0, NULL
FROM proj
