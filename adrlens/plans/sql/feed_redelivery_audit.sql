WITH contents AS (
    SELECT file_id, modified_at, list(line ORDER BY line_no) AS content
    FROM report_files JOIN report_csv_lines USING (file_id)
    GROUP BY file_id, modified_at
    HAVING bool_or(line_no > 1 AND line NOT IN ('', chr(13)))
), copies AS (
    SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY modified_at, file_id) AS original_file_id, len(content) AS num_lines
    FROM contents
)
SELECT * FROM copies WHERE file_id <> original_file_id
