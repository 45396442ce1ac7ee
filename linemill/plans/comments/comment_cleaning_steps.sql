WITH split AS (
    SELECT line_id,
           regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM {{comment_records_load}}
), steps AS (
    SELECT line_id, words,
           list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS kept,
           list_filter(
               list_transform(kept, lambda w: regexp_replace(w, '[[:punct:]]', '', 'g')),
               lambda w: w <> ''
           ) AS bare
    FROM split
)
SELECT line_id,
       len(list_filter(words, lambda w, i: i = len(words) OR w[-1] IN ('.', '!', '?')))::INTEGER
           AS n_sentences,
       coalesce(array_to_string(words, ' '), '') AS lower_case,
       coalesce(array_to_string(kept, ' '), '') AS without_stop_words,
       coalesce(array_to_string(bare, ' '), '') AS without_punctuation,
       clean_text AS lemmatized
FROM steps
JOIN {{comment_text_cleaning}} USING (line_id)
