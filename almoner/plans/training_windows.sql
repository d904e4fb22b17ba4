-- Scaled 24-month training windows of run 1, the last one padded.
WITH s AS (@panel_scaler_row@),
t AS (SELECT *, year(period) * 12 + month(period) - 1 AS m FROM (@donor_panel@) WHERE label IS NOT NULL),
b AS (SELECT *, min(m) OVER (PARTITION BY donor_id) AS fm, max(m) OVER (PARTITION BY donor_id) AS lm FROM t),
sc AS (SELECT b.*, s.* FROM b, s),
real AS (
  SELECT donor_id, CAST((m - fm) // 24 AS INT) AS window_id, CAST((m - fm) % 24 AS INT) AS pos, period,
         0 AS is_padded, CASE WHEN recency = 0 THEN 1 ELSE 0 END AS recent_gift, label,
         -3 + (season_1 - s1_min) * 6.0 / CASE WHEN s1_max = s1_min THEN 1 ELSE s1_max - s1_min END AS season_1,
         -3 + (season_2 - s2_min) * 6.0 / CASE WHEN s2_max = s2_min THEN 1 ELSE s2_max - s2_min END AS season_2,
         (recency - r_min) * 1.0 / CASE WHEN r_max = r_min THEN 1 ELSE r_max - r_min END AS recency,
         (frequency - f_min) * 1.0 / CASE WHEN f_max = f_min THEN 1 ELSE f_max - f_min END AS frequency,
         (monetary - m_center) / CASE WHEN m_scale = 0 THEN 1 ELSE m_scale END AS monetary,
         (exposure - e_min) * 1.0 / CASE WHEN e_max = e_min THEN 1 ELSE e_max - e_min END AS exposure
  FROM sc),
lastrow AS (SELECT donor_id, m, lm, fm, CAST((m - fm) // 24 AS INT) AS window_id, CAST((m - fm) % 24 AS INT) AS pos
            FROM b WHERE m = lm AND (m - fm) % 24 < 23),
padpos AS (SELECT donor_id, window_id, m + (p2 - pos) AS pm, CAST(p2 AS INT) AS pos
           FROM (SELECT *, unnest(range(pos + 1, 24)) AS p2 FROM lastrow)),
pad AS (
  SELECT donor_id, window_id, pos, make_date(CAST(pm // 12 AS INT), CAST(pm % 12 + 1 AS INT), 1) AS period,
         1 AS is_padded, 0 AS recent_gift, 0 AS label,
         -3 + (list_extract([0,1,2,3,2,1,0,-1,-2,-3,-2,-1], pm % 12 + 1) - s1_min) * 6.0
              / CASE WHEN s1_max = s1_min THEN 1 ELSE s1_max - s1_min END AS season_1,
         -3 + (list_extract([3,2,1,0,-1,-2,-3,-2,-1,0,1,2], pm % 12 + 1) - s2_min) * 6.0
              / CASE WHEN s2_max = s2_min THEN 1 ELSE s2_max - s2_min END AS season_2,
         0.0 AS recency, 0.0 AS frequency, 0.0 AS monetary, 0.0 AS exposure
  FROM padpos, s)
SELECT donor_id, window_id, pos, period, is_padded, recent_gift, label, season_1, season_2, recency, frequency,
       monetary, exposure FROM real
UNION ALL
SELECT donor_id, window_id, pos, period, is_padded, recent_gift, label, season_1, season_2, recency, frequency,
       monetary, exposure FROM pad
