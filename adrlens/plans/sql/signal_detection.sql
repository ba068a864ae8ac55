-- Per drug and primary reaction: reports, mean seriousness and 0.3/0.7 weighted score.
SELECT drug_name, adverse_event, num_reports, mean_severity,
       num_reports * 0.3e0 + mean_severity * 0.7e0 AS signal_score
FROM (
  SELECT suspect_drug AS drug_name, primary_reaction AS adverse_event,
         COUNT(report_id) AS num_reports, AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity
  FROM drug_event_reports
  GROUP BY suspect_drug, primary_reaction
) t
ORDER BY signal_score DESC, drug_name ASC NULLS FIRST, adverse_event ASC NULLS FIRST
