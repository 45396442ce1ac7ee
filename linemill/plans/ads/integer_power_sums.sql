WITH numbers AS (
    SELECT 'range' AS source, x::HUGEINT AS x FROM range(1, 5001) AS t(x)
    UNION ALL
    SELECT 'salary', estimated_salary FROM {{ad_records_load}}
    UNION ALL
    SELECT 'salary', NULL
)
SELECT source,
       count(x) AS n,
       coalesce(sum(x), 0)::DECIMAL(38, 0) AS sum_values,
       coalesce(sum(x * x), 0)::DECIMAL(38, 0) AS sum_squares,
       coalesce(sum(x * x * x), 0)::DECIMAL(38, 0) AS sum_cubes,
       coalesce(sum(x * x) FILTER (x * x % 2 = 0), 0)::DECIMAL(38, 0) AS sum_even_squares
FROM numbers
GROUP BY source
