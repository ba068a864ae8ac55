-- The four running indicators over all report rows, in one long table.
WITH s AS (SELECT report_id, age_group, manufacturer, (CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE AS score FROM drug_event_reports)
SELECT 'population_at_risk' AS result_name, age_group AS group_key, COUNT(report_id) AS num_reports,
       CAST(NULL AS DOUBLE) AS mean_severity, CAST(NULL AS DOUBLE) AS risk_score
FROM s GROUP BY age_group
UNION ALL
SELECT 'mean_severity_by_age', age_group, CAST(NULL AS BIGINT), AVG(score), CAST(NULL AS DOUBLE)
FROM s GROUP BY age_group
UNION ALL
SELECT 'reports_by_manufacturer', manufacturer, COUNT(report_id), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM s GROUP BY manufacturer
UNION ALL
SELECT 'risk_by_manufacturer', manufacturer, COUNT(report_id), AVG(score),
       COUNT(report_id) * 0.4e0 + AVG(score) * 0.6e0
FROM s GROUP BY manufacturer
