-- Reporter country values that are not two upper-case letters, with rows and a suggested code.
SELECT country, COUNT(*) AS num_rows,
       CASE WHEN regexp_full_match(upper(trim(country)), '[A-Z]{2}') THEN upper(trim(country)) END AS suggested_code
FROM drug_event_reports
WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}')
GROUP BY country
