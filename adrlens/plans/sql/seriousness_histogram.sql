-- Rows per seriousness score and severity label.
SELECT (CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE AS seriousness_score,
       CASE WHEN serious = 'Yes' THEN 'Severe' ELSE 'Non-Severe' END AS severity,
       COUNT(*) AS num_rows
FROM drug_event_reports
GROUP BY 1, 2
ORDER BY 1, 2
