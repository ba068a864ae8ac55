-- Report numbers on two or more rows: rows, distinct rows and date range.
WITH g AS (
  SELECT *, COUNT(*) AS copies FROM drug_event_reports WHERE report_id IS NOT NULL GROUP BY ALL
), d AS (
  SELECT report_id, copies,
         CAST(CASE WHEN regexp_full_match(receive_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(receive_date, '%Y-%m-%d')
            WHEN regexp_full_match(receive_date, '\d{8}') THEN try_strptime(receive_date, '%Y%m%d')
            WHEN regexp_full_match(receive_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(receive_date, '%d/%m/%Y') END AS DATE) AS receive_day
  FROM g
)
SELECT report_id, CAST(SUM(copies) AS BIGINT) AS num_rows, COUNT(*) AS num_distinct_rows,
       MIN(receive_day) AS first_receive_day, MAX(receive_day) AS last_receive_day
FROM d
GROUP BY report_id
HAVING SUM(copies) >= 2
