-- Reports per suspect drug, most reported first.
SELECT suspect_drug AS drug_name, COUNT(report_id) AS report_count
FROM drug_event_reports
GROUP BY suspect_drug
ORDER BY report_count DESC, drug_name ASC NULLS FIRST
