-- Reports, severe reports and fatality rate per raw country.
SELECT country, COUNT(report_id) AS num_reports,
       COUNT(CASE WHEN serious = 'Yes' THEN report_id END) AS num_severe_reports,
       AVG(CAST(is_fatal AS INTEGER)) AS fatality_rate
FROM drug_event_reports
GROUP BY country
