-- Missing, present and distinct values of each report column.
SELECT 'report_id' AS column_name, COUNT(*) - COUNT(report_id) AS null_count, COUNT(report_id) AS non_null_count, COUNT(DISTINCT report_id) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'receive_date' AS column_name, COUNT(*) - COUNT(receive_date) AS null_count, COUNT(receive_date) AS non_null_count, COUNT(DISTINCT receive_date) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'year' AS column_name, COUNT(*) - COUNT(year) AS null_count, COUNT(year) AS non_null_count, COUNT(DISTINCT year) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'month' AS column_name, COUNT(*) - COUNT(month) AS null_count, COUNT(month) AS non_null_count, COUNT(DISTINCT month) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'quarter' AS column_name, COUNT(*) - COUNT(quarter) AS null_count, COUNT(quarter) AS non_null_count, COUNT(DISTINCT quarter) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'serious' AS column_name, COUNT(*) - COUNT(serious) AS null_count, COUNT(serious) AS non_null_count, COUNT(DISTINCT serious) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'serious_flags' AS column_name, COUNT(*) - COUNT(serious_flags) AS null_count, COUNT(serious_flags) AS non_null_count, COUNT(DISTINCT serious_flags) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'is_fatal' AS column_name, COUNT(*) - COUNT(is_fatal) AS null_count, COUNT(is_fatal) AS non_null_count, COUNT(DISTINCT is_fatal) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'is_hospitalized' AS column_name, COUNT(*) - COUNT(is_hospitalized) AS null_count, COUNT(is_hospitalized) AS non_null_count, COUNT(DISTINCT is_hospitalized) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'is_life_threat' AS column_name, COUNT(*) - COUNT(is_life_threat) AS null_count, COUNT(is_life_threat) AS non_null_count, COUNT(DISTINCT is_life_threat) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'is_disabling' AS column_name, COUNT(*) - COUNT(is_disabling) AS null_count, COUNT(is_disabling) AS non_null_count, COUNT(DISTINCT is_disabling) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'reactions' AS column_name, COUNT(*) - COUNT(reactions) AS null_count, COUNT(reactions) AS non_null_count, COUNT(DISTINCT reactions) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'primary_reaction' AS column_name, COUNT(*) - COUNT(primary_reaction) AS null_count, COUNT(primary_reaction) AS non_null_count, COUNT(DISTINCT primary_reaction) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'reaction_outcomes' AS column_name, COUNT(*) - COUNT(reaction_outcomes) AS null_count, COUNT(reaction_outcomes) AS non_null_count, COUNT(DISTINCT reaction_outcomes) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'patient_recovered' AS column_name, COUNT(*) - COUNT(patient_recovered) AS null_count, COUNT(patient_recovered) AS non_null_count, COUNT(DISTINCT patient_recovered) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'num_reactions' AS column_name, COUNT(*) - COUNT(num_reactions) AS null_count, COUNT(num_reactions) AS non_null_count, COUNT(DISTINCT num_reactions) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'suspect_drug' AS column_name, COUNT(*) - COUNT(suspect_drug) AS null_count, COUNT(suspect_drug) AS non_null_count, COUNT(DISTINCT suspect_drug) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'brand_name' AS column_name, COUNT(*) - COUNT(brand_name) AS null_count, COUNT(brand_name) AS non_null_count, COUNT(DISTINCT brand_name) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'drug_route' AS column_name, COUNT(*) - COUNT(drug_route) AS null_count, COUNT(drug_route) AS non_null_count, COUNT(DISTINCT drug_route) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'drug_indication' AS column_name, COUNT(*) - COUNT(drug_indication) AS null_count, COUNT(drug_indication) AS non_null_count, COUNT(DISTINCT drug_indication) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'manufacturer' AS column_name, COUNT(*) - COUNT(manufacturer) AS null_count, COUNT(manufacturer) AS non_null_count, COUNT(DISTINCT manufacturer) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'pharm_class' AS column_name, COUNT(*) - COUNT(pharm_class) AS null_count, COUNT(pharm_class) AS non_null_count, COUNT(DISTINCT pharm_class) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'num_drugs' AS column_name, COUNT(*) - COUNT(num_drugs) AS null_count, COUNT(num_drugs) AS non_null_count, COUNT(DISTINCT num_drugs) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'drug_count_category' AS column_name, COUNT(*) - COUNT(drug_count_category) AS null_count, COUNT(drug_count_category) AS non_null_count, COUNT(DISTINCT drug_count_category) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'patient_age_years' AS column_name, COUNT(*) - COUNT(patient_age_years) AS null_count, COUNT(patient_age_years) AS non_null_count, COUNT(DISTINCT patient_age_years) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'age_group' AS column_name, COUNT(*) - COUNT(age_group) AS null_count, COUNT(age_group) AS non_null_count, COUNT(DISTINCT age_group) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'patient_sex' AS column_name, COUNT(*) - COUNT(patient_sex) AS null_count, COUNT(patient_sex) AS non_null_count, COUNT(DISTINCT patient_sex) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'patient_weight_kg' AS column_name, COUNT(*) - COUNT(patient_weight_kg) AS null_count, COUNT(patient_weight_kg) AS non_null_count, COUNT(DISTINCT patient_weight_kg) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'country' AS column_name, COUNT(*) - COUNT(country) AS null_count, COUNT(country) AS non_null_count, COUNT(DISTINCT country) AS num_distinct FROM drug_event_reports
UNION ALL
SELECT 'report_age_days' AS column_name, COUNT(*) - COUNT(report_age_days) AS null_count, COUNT(report_age_days) AS non_null_count, COUNT(DISTINCT report_age_days) AS num_distinct FROM drug_event_reports
