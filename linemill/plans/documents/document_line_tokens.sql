WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+') AS lines
    FROM documents
), lines AS (
    SELECT doc_id,
           generate_subscripts(lines, 1)::INTEGER AS line_no,
           regexp_extract_all(unnest(lines), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words
    FROM texts
)
SELECT doc_id, line_no,
       coalesce(array_to_string(words, ' '), '') AS tokens,
       len(words)::INTEGER AS n_tokens
FROM lines
