WITH texts AS (SELECT line_id AS id, text FROM {{comment_records_load}})
SELECT id AS line_id, form, term, origin FROM {{text_lemmas}}
