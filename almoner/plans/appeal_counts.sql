-- Contacts per constituent and month after removing exact repeats.
SELECT constituent_id, CAST(date_trunc('month', "date") AS DATE) AS period, count(*) AS contacts
FROM (SELECT DISTINCT constituent_id, "date", appeal, channel FROM appeal_log)
GROUP BY 1, 2
