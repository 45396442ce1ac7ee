WITH lemmas AS {{comment_lemmas}}
SELECT line_id, term, term_hash FROM lemmas JOIN {{term_hashes}} USING (term)
