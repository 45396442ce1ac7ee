WITH fields AS (
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM rating_lines
    WHERE line_no <> 1
)
SELECT line_id, f[1] AS tconst,
       TRY_CAST(regexp_extract(f[2], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS FLOAT) AS averagerating,
       TRY_CAST(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS numvotes
FROM fields
