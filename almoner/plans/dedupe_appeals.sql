-- Distinct appeal log rows over all columns.
SELECT DISTINCT constituent_id, "date", appeal, channel FROM appeal_log
