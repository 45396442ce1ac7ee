WITH fields AS (
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM crew_lines
    WHERE line_no <> 1
)
SELECT line_id, f[1] AS tconst, f[2] AS directors, f[3] AS writers
FROM fields
