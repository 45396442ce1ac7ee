WITH titles AS (
    SELECT *, unnest(list_distinct(string_split(genres, ','))) AS genre
    FROM {{movie_catalog_build}}
)
SELECT genre,
       (row_number() OVER best_first)::INTEGER AS position,
       tconst, primarytitle, averagerating, numvotes
FROM titles
WHERE genre <> '' AND numvotes >= 100
WINDOW best_first AS (PARTITION BY genre ORDER BY averagerating DESC, numvotes DESC, tconst)
QUALIFY position <= 10
