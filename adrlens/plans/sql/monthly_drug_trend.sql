-- Per drug and calendar month: reports, previous month's reports and the change.
WITH d AS (
  SELECT suspect_drug AS drug_name,
         CAST(date_trunc('month', try_strptime(receive_date, '%Y-%m-%d')) AS DATE) AS m
  FROM drug_event_reports
  WHERE report_id IS NOT NULL AND suspect_drug IS NOT NULL
    AND regexp_full_match(receive_date, '\d{4}-\d{2}-\d{2}')
), c AS (
  SELECT drug_name, m, COUNT(*) AS n FROM d WHERE m IS NOT NULL GROUP BY 1, 2
)
SELECT c.drug_name, strftime(c.m, '%Y-%m') AS report_month, c.n AS num_reports,
       COALESCE(p.n, 0) AS prev_month_reports, c.n - COALESCE(p.n, 0) AS change
FROM c LEFT JOIN c p ON p.drug_name = c.drug_name AND p.m = CAST(c.m - INTERVAL 1 MONTH AS DATE)
