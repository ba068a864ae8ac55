-- Reports and mean seriousness per age group and sex.
SELECT age_group, patient_sex, COUNT(report_id) AS num_reports, AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity
FROM drug_event_reports
GROUP BY 1, 2
