-- Every trailing slice of up to 24 rows of each run 1 donor's panel.
WITH p AS (SELECT *, year(period) * 12 + month(period) - 1 AS m FROM (@donor_panel@)),
b AS (SELECT *, max(m) OVER (PARTITION BY donor_id) - m + 1 AS rd, count(*) OVER (PARTITION BY donor_id) AS r FROM p)
SELECT donor_id, CAST(s AS INT) AS suffix_len, CAST(s - rd AS INT) AS pos, period, season_1, season_2, recency,
       frequency, monetary, contacts, exposure, label
FROM (SELECT *, unnest(range(rd, least(r, 24) + 1)) AS s FROM b WHERE rd <= 24)
