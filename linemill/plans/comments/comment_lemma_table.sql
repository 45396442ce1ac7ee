SELECT form, term AS lemma, origin, count(*) AS n FROM {{comment_lemmas}} GROUP BY ALL
