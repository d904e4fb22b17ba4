-- One row of scaling statistics over the labelled rows of run 1's panel.
SELECT min(season_1) AS s1_min, max(season_1) AS s1_max, min(season_2) AS s2_min, max(season_2) AS s2_max,
       min(recency) AS r_min, max(recency) AS r_max, min(frequency) AS f_min, max(frequency) AS f_max,
       min(contacts) AS c_min, max(contacts) AS c_max, min(exposure) AS e_min, max(exposure) AS e_max,
       quantile_cont(monetary, 0.5) AS m_center,
       quantile_cont(monetary, 0.75) - quantile_cont(monetary, 0.25) AS m_scale
FROM (@donor_panel@) WHERE label IS NOT NULL
