SELECT file_name,
       count(*) AS n_rows,
       count(averagerating) AS n_rated,
       coalesce(sum(numvotes), 0)::BIGINT AS total_votes
FROM {{rating_table_load}}
JOIN rating_lines USING (line_id)
GROUP BY file_name
