-- Groups of different report numbers with the same drug, reaction, date, age, sex and country.
SELECT suspect_drug, primary_reaction, receive_date, patient_age_years, patient_sex, country,
       COUNT(DISTINCT report_id) AS num_report_ids, MIN(report_id) AS min_report_id,
       MAX(report_id) AS max_report_id
FROM drug_event_reports
WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL
  AND receive_date IS NOT NULL AND patient_age_years IS NOT NULL AND patient_sex IS NOT NULL
  AND country IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING COUNT(DISTINCT report_id) >= 2
