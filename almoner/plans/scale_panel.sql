-- Every run 1 panel row scaled with statistics of the labelled rows.
WITH s AS (@panel_scaler_row@), p AS (@donor_panel@)
SELECT donor_id, period,
       (contacts - c_min) * 1.0 / CASE WHEN c_max = c_min THEN 1 ELSE c_max - c_min END AS contacts,
       label,
       -3 + (season_1 - s1_min) * 6.0 / CASE WHEN s1_max = s1_min THEN 1 ELSE s1_max - s1_min END AS season_1,
       -3 + (season_2 - s2_min) * 6.0 / CASE WHEN s2_max = s2_min THEN 1 ELSE s2_max - s2_min END AS season_2,
       (recency - r_min) * 1.0 / CASE WHEN r_max = r_min THEN 1 ELSE r_max - r_min END AS recency,
       (frequency - f_min) * 1.0 / CASE WHEN f_max = f_min THEN 1 ELSE f_max - f_min END AS frequency,
       (monetary - m_center) / CASE WHEN m_scale = 0 THEN 1 ELSE m_scale END AS monetary,
       (exposure - e_min) * 1.0 / CASE WHEN e_max = e_min THEN 1 ELSE e_max - e_min END AS exposure
FROM p, s
