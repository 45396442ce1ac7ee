-- The cleaned text of each row of the enclosing statement's texts(id, text).
SELECT id,
       coalesce(string_agg(term, ' ' ORDER BY place), '') AS clean_text,
       count(term)::INTEGER AS n_tokens
FROM texts
LEFT JOIN {{text_lemmas}} USING (id)
GROUP BY id
