-- Report rows against distinct report numbers per drug.
SELECT suspect_drug AS drug_name, COUNT(report_id) AS num_reports,
       COUNT(DISTINCT report_id) AS num_distinct_reports
FROM drug_event_reports
GROUP BY suspect_drug
