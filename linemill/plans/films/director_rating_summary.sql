WITH titles AS (
    SELECT *, unnest(list_distinct(string_split(directors, ','))) AS director
    FROM {{movie_catalog_build}}
)
SELECT director,
       count(*) AS n_titles,
       count(averagerating) AS n_rated,
       coalesce(sum(numvotes), 0)::BIGINT AS total_votes,
       sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0) AS weighted_rating,
       first(tconst ORDER BY averagerating DESC, numvotes DESC, tconst)
           FILTER (averagerating IS NOT NULL) AS best_tconst
FROM titles
WHERE director <> ''
GROUP BY director
