SELECT line_id, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id
FROM {{comment_records_load}}
JOIN comment_lines USING (line_id)
