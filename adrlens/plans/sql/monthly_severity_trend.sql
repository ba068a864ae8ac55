-- Monthly volume, severe volume, mean seriousness and fatality rate.
SELECT substring(receive_date, 1, 7) AS report_month,
       COUNT(*) AS num_rows,
       COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN serious = 'Yes' THEN report_id END) AS num_severe_reports,
       AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity,
       AVG(CAST(is_fatal AS INTEGER)) AS fatality_rate
FROM drug_event_reports
GROUP BY 1
ORDER BY report_month ASC NULLS FIRST
