-- Per delivered file: header check, data records and malformed records.
WITH l AS (
  SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text
  FROM report_csv_lines WHERE line_no > 1
), q AS (
  SELECT *, length(text) - length(replace(text, '"', '')) AS nq FROM l
), c AS (
  SELECT *, SUM(nq) OVER (PARTITION BY file_id ORDER BY line_no) - nq AS quotes_before FROM q
), s AS (
  SELECT *, MAX(CASE WHEN quotes_before % 2 = 0 THEN line_no END)
              OVER (PARTITION BY file_id ORDER BY line_no) AS record_line
  FROM c
), r AS (
  SELECT file_id, CAST(record_line AS INTEGER) AS line_no,
         string_agg(text, chr(10) ORDER BY line_no) AS record
  FROM s GROUP BY file_id, record_line
), f AS (
  SELECT file_id, line_no,
         list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda v: CASE WHEN v = '' OR v = '""' THEN NULL
                          WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"')
                          ELSE v END) AS fv
  FROM r WHERE record <> ''
), t AS (
  SELECT file_id, line_no, CAST(len(fv) AS INTEGER) AS num_fields,
         list_bool_or([fv[i] IS NOT NULL AND lower(fv[i]) NOT IN ('true', 'false') FOR i IN [8, 9, 10, 11, 15]])
      OR list_bool_or([fv[i] IS NOT NULL AND NOT (regexp_full_match(fv[i], '[+-]?[0-9]+')
                        AND TRY_CAST(fv[i] AS HUGEINT) BETWEEN -2147483648 AND 2147483647) FOR i IN [3, 4, 16, 23, 30]])
      OR list_bool_or([fv[i] IS NOT NULL AND NOT (regexp_full_match(fv[i], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                        OR fv[i] IN ('NaN', 'Inf', '-Inf')) FOR i IN [25, 28]]) AS bad_value
  FROM f
), checked AS (
  SELECT file_id, line_no, num_fields,
         CASE WHEN num_fields < 30 THEN 'short' WHEN num_fields > 30 THEN 'long'
              WHEN bad_value THEN 'bad_value' END AS reason
  FROM t
), per_file AS (
  SELECT file_id, COUNT(*) AS data_records, COUNT(reason) AS bad_records FROM checked GROUP BY file_id
), headers AS (
  SELECT file_id, regexp_replace(line, '\r$', '') = 'report_id,receive_date,year,month,quarter,serious,serious_flags,is_fatal,is_hospitalized,is_life_threat,is_disabling,reactions,primary_reaction,reaction_outcomes,patient_recovered,num_reactions,suspect_drug,brand_name,drug_route,drug_indication,manufacturer,pharm_class,num_drugs,drug_count_category,patient_age_years,age_group,patient_sex,patient_weight_kg,country,report_age_days' AS header_ok
  FROM report_csv_lines WHERE line_no = 1
)
SELECT f.file_id, f.file_name, f.modified_at,
       COALESCE(h.header_ok, false) AS header_ok,
       COALESCE(p.data_records, 0) AS data_records,
       COALESCE(p.bad_records, 0) AS bad_records
FROM report_files f
LEFT JOIN headers h ON h.file_id = f.file_id
LEFT JOIN per_file p ON p.file_id = f.file_id
