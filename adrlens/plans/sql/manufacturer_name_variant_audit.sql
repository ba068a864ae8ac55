-- Maker names with several spellings differing in case, outer spaces or full stops.
WITH s AS (
  SELECT upper(trim(replace(manufacturer, '.', ''))) AS normalized_name, manufacturer, COUNT(*) AS n
  FROM drug_event_reports WHERE manufacturer IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY normalized_name ORDER BY n DESC, manufacturer DESC) AS k FROM s
)
SELECT normalized_name, COUNT(*) AS num_spellings, CAST(SUM(n) AS BIGINT) AS num_rows,
       max(CASE WHEN k = 1 THEN manufacturer END) AS most_common_spelling,
       max(CASE WHEN k = 1 THEN n END) AS most_common_rows
FROM ranked
GROUP BY normalized_name
HAVING COUNT(*) >= 2
