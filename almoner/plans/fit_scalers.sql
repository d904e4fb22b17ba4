-- Scaling statistics over every labelled panel row of run 1.
WITH s AS (@panel_scaler_row@)
SELECT 'season_1' AS feature, -3.0::DOUBLE AS lo, 3.0::DOUBLE AS hi, s1_min::DOUBLE AS "min", s1_max::DOUBLE AS "max",
       NULL::DOUBLE AS center, NULL::DOUBLE AS scale FROM s
UNION ALL SELECT 'season_2', -3.0, 3.0, s2_min, s2_max, NULL, NULL FROM s
UNION ALL SELECT 'recency', 0.0, 1.0, r_min, r_max, NULL, NULL FROM s
UNION ALL SELECT 'frequency', 0.0, 1.0, f_min, f_max, NULL, NULL FROM s
UNION ALL SELECT 'contacts', 0.0, 1.0, c_min, c_max, NULL, NULL FROM s
UNION ALL SELECT 'exposure', 0.0, 1.0, e_min, e_max, NULL, NULL FROM s
UNION ALL SELECT 'monetary', NULL, NULL, NULL, NULL, m_center, m_scale FROM s
