-- Reports per seven-character receipt month prefix.
SELECT substring(receive_date, 1, 7) AS report_month, COUNT(report_id) AS num_reports
FROM drug_event_reports
GROUP BY 1
ORDER BY report_month ASC NULLS FIRST
