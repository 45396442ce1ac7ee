WITH fields AS (
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM title_lines
    WHERE line_no <> 1
)
SELECT line_id, f[1] AS tconst, f[2] AS titletype, f[3] AS primarytitle, f[4] AS originaltitle,
       TRY_CAST(regexp_extract(f[5], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS isadult,
       TRY_CAST(regexp_extract(f[6], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS startyear,
       f[7] AS endyear,
       TRY_CAST(regexp_extract(f[8], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS runtimeminutes,
       f[9] AS genres
FROM fields
