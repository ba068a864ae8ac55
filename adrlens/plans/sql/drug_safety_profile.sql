-- Every per-drug indicator side by side.
SELECT suspect_drug AS drug_name,
       COUNT(*) AS num_rows,
       COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN serious = 'Yes' THEN report_id END) AS num_severe_reports,
       AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity,
       COUNT(report_id) * 0.4e0 + AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) * 0.6e0 AS risk_score,
       AVG(CAST(is_hospitalized AS INTEGER)) AS hospitalization_rate,
       AVG(CAST(is_fatal AS INTEGER)) AS fatality_rate
FROM drug_event_reports
GROUP BY suspect_drug
