SELECT word, count(*) AS n FROM {{document_words}} GROUP BY word
