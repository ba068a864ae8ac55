-- PRR per drug, reaction and receipt quarter, and the pair's first quarter as a signal.
WITH r AS (
  SELECT suspect_drug AS drug, primary_reaction AS event,
         CASE WHEN regexp_full_match(receive_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(receive_date, '%Y-%m-%d')
              WHEN regexp_full_match(receive_date, '[0-9]{8}') THEN try_strptime(receive_date, '%Y%m%d')
              WHEN regexp_full_match(receive_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(receive_date, '%d/%m/%Y') END AS day
  FROM drug_event_reports
  WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL AND primary_reaction IS NOT NULL
), p AS (
  SELECT drug, event, strftime(day, '%Y') || '-Q' || quarter(day) AS q, COUNT(*) AS a
  FROM r WHERE day IS NOT NULL GROUP BY ALL
), m AS (
  SELECT *, SUM(a) OVER (PARTITION BY drug, q) - a AS b, SUM(a) OVER (PARTITION BY event, q) - a AS c,
         SUM(a) OVER (PARTITION BY q) AS n
  FROM p
), t AS (
  SELECT drug, event, q, a, c, n - a - b - c AS d, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (n - a - b)) END AS prr,
         CASE WHEN c > 0 THEN sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (n - a - b)) END AS se
  FROM m
), s AS (
  SELECT *, prr * exp(-1.96e0 * se) AS prr_lower,
         a >= 3 AND (COALESCE(prr * exp(-1.96e0 * se) > 1, false) OR (c = 0 AND d <> 0)) AS is_signal
  FROM t
)
SELECT drug AS drug_name, event AS adverse_event, q AS receipt_quarter, a AS num_reports, prr, prr_lower, is_signal,
       MIN(CASE WHEN is_signal THEN q END) OVER (PARTITION BY drug, event) AS first_signal_quarter
FROM s
