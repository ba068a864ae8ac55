-- The 13 analysis columns, one row per report row.
SELECT report_id,
       receive_date AS report_date,
       suspect_drug AS drug_name,
       pharm_class AS drug_class,
       primary_reaction AS adverse_event,
       CASE WHEN serious = 'Yes' THEN 'Severe' ELSE 'Non-Severe' END AS severity,
       CASE WHEN patient_recovered THEN 'Recovered' ELSE 'Not Recovered' END AS outcome,
       age_group, country, manufacturer, is_fatal, is_hospitalized,
       (CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::DOUBLE AS seriousness_score
FROM drug_event_reports
