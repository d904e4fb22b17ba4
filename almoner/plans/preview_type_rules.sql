-- What each run's type pattern removes under every combination of the rule's switches.
WITH g AS (
  SELECT gift_id, any_value(constituent_id) AS donor_id, any_value("type") AS gift_type,
         any_value(CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18,2))) AS amount
  FROM gift_ledger GROUP BY gift_id),
nz AS (SELECT * FROM g WHERE donor_id IS NOT NULL AND amount IS DISTINCT FROM 0),
switch AS (SELECT unnest([false, true]) AS v),
rule AS (
  SELECT DISTINCT r.type_pattern, m.v AS match_pattern, n.v AS exclude_nans, c.v AS case_sensitive, x.v AS regex
  FROM run_config r, switch m, switch n, switch c, switch x),
flag AS (
  SELECT rule.*, nz.donor_id,
         CASE WHEN gift_type IS NULL THEN exclude_nans
              ELSE (CASE WHEN regex AND case_sensitive THEN regexp_matches(gift_type, type_pattern)
                         WHEN regex THEN regexp_matches(gift_type, type_pattern, 'i')
                         WHEN case_sensitive THEN contains(gift_type, type_pattern)
                         ELSE contains(lower(gift_type), lower(type_pattern)) END) = match_pattern END AS flagged
  FROM rule, nz),
donor AS (
  SELECT type_pattern, match_pattern, exclude_nans, case_sensitive, regex, donor_id,
         count(*) FILTER (WHERE flagged) AS flagged, count(*) AS n
  FROM flag GROUP BY ALL)
SELECT type_pattern, match_pattern, exclude_nans, case_sensitive, regex,
       CAST(sum(flagged) AS BIGINT) AS flagged_gifts, count(*) FILTER (WHERE flagged > 0) AS removed_donors,
       count(*) FILTER (WHERE flagged = 0) AS kept_donors, CAST(coalesce(sum(n) FILTER (WHERE flagged = 0), 0) AS BIGINT) AS kept_gifts
FROM donor GROUP BY ALL
