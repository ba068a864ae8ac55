-- Spellings of reaction terms that differ only in case, outer spaces or accents.
WITH uses AS (
  SELECT primary_reaction AS spelling, 1 AS p, 0 AS l FROM drug_event_reports
  UNION ALL
  SELECT ltrim(unnest(string_split(reactions, ',')), ' '), 0, 1 FROM drug_event_reports
), s AS (
  SELECT spelling, strip_accents(lower(trim(spelling, ' '))) AS term,
         CAST(SUM(p) AS BIGINT) AS num_primary, CAST(SUM(l) AS BIGINT) AS num_listed
  FROM uses WHERE trim(spelling, ' ') <> '' GROUP BY 1, 2
)
SELECT spelling,
       first_value(spelling) OVER (PARTITION BY term ORDER BY num_primary + num_listed DESC, spelling) AS preferred_spelling,
       num_primary, num_listed
FROM s QUALIFY COUNT(*) OVER (PARTITION BY term) > 1
