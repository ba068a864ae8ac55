-- Each drug's five primary reactions with the highest signal score.
WITH s AS (
  SELECT suspect_drug AS drug_name, primary_reaction AS adverse_event,
         COUNT(report_id) AS num_reports, AVG((CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE) AS mean_severity
  FROM drug_event_reports GROUP BY 1, 2
), r AS (
  SELECT *, num_reports * 0.3e0 + mean_severity * 0.7e0 AS signal_score FROM s
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY drug_name
             ORDER BY signal_score DESC, adverse_event ASC NULLS LAST) AS INTEGER) AS rank
  FROM r
)
SELECT drug_name, rank, adverse_event, num_reports, mean_severity, signal_score
FROM k WHERE rank <= 5
