-- Rows listing two different reaction terms together.
WITH t AS (
  SELECT row_number() OVER () AS rid, list_filter(list_transform(string_split(reactions, ','), lambda x: trim(x)), lambda x: x <> '') AS terms
  FROM drug_event_reports WHERE reactions IS NOT NULL
), u AS (
  SELECT DISTINCT rid, term FROM (SELECT rid, unnest(terms) AS term FROM t) x
)
SELECT a.term AS term_a, b.term AS term_b, COUNT(*) AS num_rows
FROM u a JOIN u b ON a.rid = b.rid AND a.term < b.term
GROUP BY 1, 2
