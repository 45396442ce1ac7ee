SELECT *,
       contains(line, 'CYLINDERS') AS is_header,
       list_transform(f[1:7], lambda x, i: CASE WHEN i = 4 AND x = '?' THEN 80 ELSE
           TRY_CAST(regexp_extract(x, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) END) AS v,
       len(f) < 8 AS is_short,
       list_position(list_transform(v, lambda x: x IS NULL), true) - 1 AS bad_field
FROM (SELECT *, string_split(line, ',') AS f FROM fuel_lines)
