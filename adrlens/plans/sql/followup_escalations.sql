WITH v AS (
    SELECT report_id, coalesce(is_fatal, false) AS fatal,
           (CASE WHEN is_fatal THEN 4 ELSE 0 END + CASE WHEN is_life_threat THEN 3 ELSE 0 END
            + CASE WHEN is_hospitalized THEN 2 ELSE 0 END + CASE WHEN is_disabling THEN 1 ELSE 0 END)::double AS score,
           coalesce(CASE WHEN regexp_full_match(receive_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(receive_date, '%Y-%m-%d') END,
             CASE WHEN regexp_full_match(receive_date, '\d{8}') THEN try_strptime(receive_date, '%Y%m%d') END,
             CASE WHEN regexp_full_match(receive_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(receive_date, '%d/%m/%Y') END)::date AS day
    FROM drug_event_reports WHERE report_id IS NOT NULL
), ends AS (
    SELECT *, min(day) OVER (PARTITION BY report_id) AS first_day, max(day) OVER (PARTITION BY report_id) AS last_day
    FROM v WHERE day IS NOT NULL
)
SELECT report_id, first_day, last_day,
       max(score) FILTER (day = first_day) AS first_score, max(score) FILTER (day = last_day) AS last_score,
       bool_or(fatal) FILTER (day = last_day) AND NOT bool_or(fatal) FILTER (day = first_day) AS became_fatal
FROM ends GROUP BY report_id, first_day, last_day
HAVING last_day > first_day AND last_score > first_score
