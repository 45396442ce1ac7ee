SELECT line_id, page_id, f[1] AS text,
       TRY_CAST(f[3] AS INTEGER) AS hate, TRY_CAST(f[4] AS INTEGER) AS insult,
       TRY_CAST(f[5] AS INTEGER) AS obscene, TRY_CAST(f[7] AS INTEGER) AS severe_toxic,
       TRY_CAST(f[8] AS INTEGER) AS threat, TRY_CAST(f[9] AS INTEGER) AS toxic
FROM {{checked_comment_lines}}
WHERE NOT is_short AND bad_field IS NULL
