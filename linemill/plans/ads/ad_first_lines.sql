SELECT (row_number() OVER (ORDER BY file_name, line_no))::INTEGER AS position,
       file_name, line_no, line
FROM ad_lines
QUALIFY position <= 20
