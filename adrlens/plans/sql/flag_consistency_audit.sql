-- Rows per raw seriousness answer and whether any criterion is set.
SELECT serious, (is_fatal OR is_life_threat OR is_hospitalized OR is_disabling) AS any_flag,
       COUNT(*) AS num_rows
FROM drug_event_reports
GROUP BY 1, 2
