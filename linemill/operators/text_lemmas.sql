-- One row per word that survives the cleaning of the enclosing statement's texts(id, text).
WITH words AS (
    SELECT id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (
        SELECT id, regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+') AS words
        FROM texts
    )
), forms AS (
    SELECT id, place, regexp_replace(word, '[[:punct:]]', '', 'g') AS form
    FROM words
    WHERE word NOT IN (SELECT word FROM stop_words) AND form <> ''
), vocabulary AS (
    SELECT DISTINCT form FROM forms
), endings(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT form, form AS lemma, 'noun' AS origin FROM vocabulary
    UNION ALL
    SELECT form, base, 'irregular' FROM vocabulary JOIN noun_forms ON word = form
    UNION ALL
    SELECT form, left(form, length(form) - length(plural)) || singular, 'ending'
    FROM vocabulary
    JOIN endings ON ends_with(form, plural)
    WHERE form NOT IN (SELECT word FROM noun_forms WHERE base IS NOT NULL)
), winners AS (
    SELECT *
    FROM candidates
    WHERE lemma IN (SELECT word FROM noun_forms WHERE base IS NULL)
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY length(lemma), lemma, origin DESC) = 1
)
SELECT id, place, form, coalesce(lemma, form) AS term, coalesce(origin, 'unknown') AS origin
FROM forms
LEFT JOIN winners USING (form)
