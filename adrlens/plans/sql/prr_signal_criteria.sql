-- PRR with 95% interval, Yates chi-square and the a>=3, PRR>=2 (or undefined), chi-square>=4 screening flag.
WITH r AS (
  SELECT suspect_drug AS d, primary_reaction AS e FROM drug_event_reports
  WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL
), p AS (SELECT d, e, COUNT(*) AS a FROM r GROUP BY 1, 2),
dt AS (SELECT d, COUNT(*) AS t FROM r GROUP BY 1),
et AS (SELECT e, COUNT(*) AS t FROM r GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM r),
x AS (
  SELECT p.d AS drug_name, p.e AS adverse_event,
         CAST(p.a AS DOUBLE) AS a, CAST(dt.t - p.a AS DOUBLE) AS b, CAST(et.t - p.a AS DOUBLE) AS c,
         CAST(n.n - dt.t - et.t + p.a AS DOUBLE) AS d, p.a AS a_count
  FROM p JOIN dt ON dt.d = p.d JOIN et ON et.e = p.e CROSS JOIN n
  WHERE p.a >= 3
), s AS (
  SELECT *,
         CASE WHEN c + d = 0 OR c = 0 THEN NULL ELSE (a / (a + b)) / (c / (c + d)) END AS prr,
         CASE WHEN c = 0 OR c + d = 0 THEN NULL ELSE sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d)) END AS se,
         CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) = 0 THEN NULL
              ELSE power(greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0), 2) * (a + b + c + d)
                   / ((a + b) * (c + d) * (a + c) * (b + d)) END AS chi_square
  FROM x
)
SELECT drug_name, adverse_event, a_count AS a, prr,
       CASE WHEN prr > 0 THEN exp(ln(prr) - 1.96e0 * se) END AS prr_lower95,
       CASE WHEN prr > 0 THEN exp(ln(prr) + 1.96e0 * se) END AS prr_upper95,
       chi_square,
       COALESCE(a_count >= 3 AND (prr IS NULL OR prr >= 2) AND chi_square >= 4, false) AS is_signal
FROM s
