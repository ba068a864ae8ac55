-- Rows per reported age group and the group the age implies.
SELECT age_group,
       CASE WHEN patient_age_years IS NULL THEN NULL
            WHEN patient_age_years < 0 OR patient_age_years > 130 THEN 'Invalid'
            WHEN patient_age_years < 18 THEN 'Child'
            WHEN patient_age_years < 65 THEN 'Adult'
            ELSE 'Elderly' END AS implied_group,
       COUNT(*) AS num_rows
FROM drug_event_reports
GROUP BY 1, 2
