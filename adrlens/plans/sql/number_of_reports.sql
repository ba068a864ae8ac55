-- Reports per suspect drug.
SELECT suspect_drug AS drug_name, COUNT(report_id) AS num_reports
FROM drug_event_reports
GROUP BY suspect_drug
