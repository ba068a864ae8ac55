-- Share of hospitalised among known values, drugs with more than ten reports.
SELECT suspect_drug AS drug_name, COUNT(report_id) AS num_reports,
       AVG(CAST(is_hospitalized AS INTEGER)) AS hospitalization_rate
FROM drug_event_reports
GROUP BY suspect_drug
HAVING COUNT(report_id) > 10
ORDER BY hospitalization_rate DESC NULLS LAST, drug_name ASC NULLS FIRST
