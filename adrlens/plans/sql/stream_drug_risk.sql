-- Running per-drug reports, mean seriousness and 0.4/0.6 weighted risk.
SELECT drug_name, num_reports, mean_severity,
       num_reports * 0.4e0 + mean_severity * 0.6e0 AS risk_score
FROM (
  SELECT suspect_drug AS drug_name, COUNT(report_id) AS num_reports,
         AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity
  FROM drug_event_reports
  GROUP BY suspect_drug
) t
