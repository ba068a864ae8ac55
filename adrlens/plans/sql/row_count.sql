-- All loaded report rows, repeats and NULL report numbers included.
SELECT COUNT(*) AS row_count FROM drug_event_reports
