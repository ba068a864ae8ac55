-- Two-by-two table counts, PRR and ROR per drug and primary reaction.
WITH r AS (
  SELECT suspect_drug AS d, primary_reaction AS e FROM drug_event_reports
  WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL
), p AS (SELECT d, e, COUNT(*) AS a FROM r GROUP BY 1, 2),
dt AS (SELECT d, COUNT(*) AS t FROM r GROUP BY 1),
et AS (SELECT e, COUNT(*) AS t FROM r GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM r),
x AS (
  SELECT p.d AS drug_name, p.e AS adverse_event, p.a AS a, dt.t - p.a AS b, et.t - p.a AS c,
         n.n - dt.t - et.t + p.a AS d
  FROM p JOIN dt ON dt.d = p.d JOIN et ON et.e = p.e CROSS JOIN n
  WHERE p.a >= 3
)
SELECT drug_name, adverse_event, a, b, c, d,
       CASE WHEN CAST(c AS DOUBLE) + CAST(d AS DOUBLE) = 0 OR c = 0 THEN NULL
            ELSE (CAST(a AS DOUBLE) / (CAST(a AS DOUBLE) + CAST(b AS DOUBLE)))
               / (CAST(c AS DOUBLE) / (CAST(c AS DOUBLE) + CAST(d AS DOUBLE))) END AS prr,
       CASE WHEN b = 0 OR c = 0 THEN NULL
            ELSE (CAST(a AS DOUBLE) * CAST(d AS DOUBLE)) / (CAST(b AS DOUBLE) * CAST(c AS DOUBLE)) END AS ror
FROM x
