WITH titles AS (
    SELECT *, unnest(list_distinct(string_split(genres, ','))) AS genre
    FROM {{movie_catalog_build}}
)
SELECT genre,
       TRY_CAST(floor(startyear / 10) * 10 AS INTEGER) AS decade,
       count(*) AS n_titles,
       count(averagerating) AS n_rated,
       coalesce(sum(numvotes), 0)::BIGINT AS total_votes,
       avg(averagerating) AS avg_rating,
       sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0) AS weighted_rating
FROM titles
WHERE genre <> ''
GROUP BY 1, 2
