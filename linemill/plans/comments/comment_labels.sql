SELECT line_id, label, flag
FROM {{comment_records_load}}
UNPIVOT (flag FOR label IN (hate, insult, obscene, severe_toxic, threat, toxic))
