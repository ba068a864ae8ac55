-- Reports per drug and listed reaction term, each term once per row.
WITH t AS (
  SELECT row_number() OVER () AS rid, suspect_drug, list_filter(list_transform(string_split(reactions, ','), lambda x: trim(x)), lambda x: x <> '') AS terms
  FROM drug_event_reports WHERE report_id IS NOT NULL AND reactions IS NOT NULL
), u AS (
  SELECT DISTINCT rid, suspect_drug, term FROM (SELECT rid, suspect_drug, unnest(terms) AS term FROM t) x
)
SELECT suspect_drug AS drug_name, term AS reaction_term, COUNT(*) AS num_reports
FROM u
GROUP BY 1, 2
