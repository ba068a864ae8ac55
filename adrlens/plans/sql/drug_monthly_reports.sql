-- Reports and severe reports per drug and receipt month prefix.
SELECT suspect_drug AS drug_name, substring(receive_date, 1, 7) AS report_month,
       COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN serious = 'Yes' THEN report_id END) AS num_severe_reports
FROM drug_event_reports
GROUP BY 1, 2
