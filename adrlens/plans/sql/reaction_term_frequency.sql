-- Mentions and rows of every listed reaction term.
WITH t AS (
  SELECT row_number() OVER () AS rid, list_filter(list_transform(string_split(reactions, ','), lambda x: trim(x)), lambda x: x <> '') AS terms
  FROM drug_event_reports WHERE reactions IS NOT NULL
), u AS (
  SELECT rid, unnest(terms) AS term FROM t
)
SELECT term AS reaction_term, COUNT(*) AS num_mentions, COUNT(DISTINCT rid) AS num_rows
FROM u
GROUP BY term
ORDER BY num_mentions DESC, reaction_term
