-- Drugs on at least one percent of all report rows.
WITH c AS (SELECT suspect_drug AS drug_name, COUNT(*) AS estimated_rows FROM drug_event_reports GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM drug_event_reports)
SELECT drug_name, estimated_rows, estimated_rows / n AS share
FROM c CROSS JOIN n
WHERE drug_name IS NOT NULL AND estimated_rows >= n * 0.01e0
