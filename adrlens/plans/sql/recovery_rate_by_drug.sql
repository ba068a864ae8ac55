-- Recovered share of all rows, drugs with more than ten reports.
SELECT suspect_drug AS drug_name,
       COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN patient_recovered THEN 1 END) AS num_recovered,
       COUNT(CASE WHEN patient_recovered THEN 1 END) / COUNT(*) AS recovery_rate
FROM drug_event_reports
GROUP BY suspect_drug
HAVING COUNT(report_id) > 10
ORDER BY recovery_rate DESC, drug_name ASC NULLS FIRST
