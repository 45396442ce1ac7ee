-- Each person takes over the lowest key among their colleagues until nothing changes.
WITH RECURSIVE credits AS MATERIALIZED (
    SELECT DISTINCT tconst, person
    FROM (
        SELECT tconst, unnest(string_split(concat_ws(',', directors, writers), ',')) AS person
        FROM {{current_crew}}
    )
    WHERE person <> ''
), lowest(person, group_id) USING KEY (person) AS (
    SELECT DISTINCT person, person FROM credits
    UNION ALL
    SELECT colleague.person, min(changed.group_id)
    FROM lowest AS changed
    JOIN credits AS own ON own.person = changed.person
    JOIN credits AS colleague ON colleague.tconst = own.tconst
    JOIN recurring.lowest AS known ON known.person = colleague.person
    WHERE changed.group_id < known.group_id
    GROUP BY colleague.person
)
SELECT person, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM lowest
