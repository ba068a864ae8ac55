-- Running reports and severe reports per receipt month prefix.
SELECT substring(receive_date, 1, 7) AS report_month, COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN serious = 'Yes' THEN report_id END) AS num_severe_reports
FROM drug_event_reports
GROUP BY 1
