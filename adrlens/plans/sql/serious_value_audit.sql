-- Every raw seriousness answer, its rows and its severity label.
SELECT serious, COUNT(*) AS num_rows,
       CASE WHEN serious = 'Yes' THEN 'Severe' ELSE 'Non-Severe' END AS severity
FROM drug_event_reports
GROUP BY serious
ORDER BY num_rows DESC, serious ASC NULLS FIRST
