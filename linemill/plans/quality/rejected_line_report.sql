SELECT source, line_id, file_name, line_no, verdict AS reason,
       CASE WHEN verdict = 'bad_value' THEN bad_field::INTEGER END AS bad_field,
       CASE WHEN verdict = 'bad_value' THEN bad_text END AS bad_text
FROM {{line_verdicts}}
WHERE verdict NOT IN ('header', 'record')
