-- Risk score and distinct drugs per pharmacologic class.
SELECT drug_class, num_reports, mean_severity,
       num_reports * 0.4e0 + mean_severity * 0.6e0 AS risk_score, num_drugs
FROM (
  SELECT pharm_class AS drug_class, COUNT(report_id) AS num_reports,
         AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity, COUNT(DISTINCT suspect_drug) AS num_drugs
  FROM drug_event_reports GROUP BY 1
) t
ORDER BY risk_score DESC, drug_class ASC NULLS FIRST
