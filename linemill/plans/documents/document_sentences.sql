-- A sentence runs from a character that is no space up to the first mark that a space follows.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        text || ' ',
        replace('(?s)_*(.*?[.!?])_|_*(.+)', '_', '[\t-\r\x1c-\x1f\x{85}\p{Z}]')
    ) AS pieces
    FROM documents
), sentences AS (
    SELECT doc_id,
           generate_subscripts(pieces, 1)::INTEGER AS position,
           regexp_replace(
               unnest(pieces), replace('^_+|_+$', '_', '[\t-\r\x1c-\x1f\x{85}\p{Z}]'), '', 'g'
           ) AS sentence
    FROM texts
)
SELECT *, len(regexp_extract_all(sentence, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+'))::INTEGER AS n_words
FROM sentences
WHERE sentence <> ''
