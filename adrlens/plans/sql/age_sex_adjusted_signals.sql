WITH r AS (
    SELECT suspect_drug AS d, primary_reaction AS e, row(age_group, patient_sex)::varchar AS s
    FROM drug_event_reports WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL
), pairs AS (SELECT d, e, count(*) AS num FROM r GROUP BY ALL HAVING count(*) >= 3),
strata AS (SELECT s, count(*) AS n FROM r GROUP BY s),
by_drug AS (SELECT d, s, count(*) AS k FROM r GROUP BY ALL), by_event AS (SELECT e, s, count(*) AS k FROM r GROUP BY ALL),
by_pair AS (SELECT d, e, s, count(*) AS k FROM r GROUP BY ALL),
cells AS (
    SELECT pairs.d, pairs.e, num, n, coalesce(p.k, 0)::double AS a, coalesce(x.k, 0) - a AS b, coalesce(y.k, 0) - a AS c, n - a - b - c AS neither
    FROM pairs CROSS JOIN strata
    LEFT JOIN by_pair p ON p.d = pairs.d AND p.e = pairs.e AND p.s = strata.s
    LEFT JOIN by_drug x ON x.d = pairs.d AND x.s = strata.s
    LEFT JOIN by_event y ON y.e = pairs.e AND y.s = strata.s
)
SELECT d AS drug_name, e AS adverse_event, num AS num_reports,
       sum(a) * sum(neither) / nullif(sum(b) * sum(c), 0) AS ror,
       sum(a * neither / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
FROM cells GROUP BY d, e, num
