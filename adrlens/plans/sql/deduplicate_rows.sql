-- Each distinct report row once.
SELECT DISTINCT * FROM drug_event_reports
