-- Drug names with several spellings differing in case or outer spaces.
WITH s AS (
  SELECT upper(trim(suspect_drug)) AS normalized_name, suspect_drug, COUNT(*) AS n
  FROM drug_event_reports WHERE suspect_drug IS NOT NULL GROUP BY 1, 2
)
SELECT normalized_name, COUNT(*) AS num_spellings, CAST(SUM(n) AS BIGINT) AS num_rows,
       CAST(SUM(CASE WHEN suspect_drug = normalized_name THEN n ELSE 0 END) AS BIGINT) AS num_canonical_rows
FROM s
GROUP BY normalized_name
HAVING COUNT(*) >= 2
