-- Distinct non-NULL report numbers per manufacturer.
SELECT manufacturer, COUNT(DISTINCT report_id) AS num_distinct_reports
FROM drug_event_reports
WHERE report_id IS NOT NULL
GROUP BY manufacturer
