-- Severe reports per suspect drug, for drugs with a severe row.
SELECT suspect_drug AS drug_name, COUNT(report_id) AS num_severe_reports
FROM drug_event_reports
WHERE serious = 'Yes'
GROUP BY suspect_drug
