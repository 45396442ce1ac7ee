SELECT *,
       contains(line, 'FUELTYPE') AS is_header,
       TRY_CAST(regexp_extract(f[8], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS hp,
       len(f) < 8 AS is_short,
       CASE WHEN hp IS NULL THEN 7 END AS bad_field
FROM (SELECT *, string_split(line, ',') AS f FROM car_lines)
