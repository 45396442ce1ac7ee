SELECT line_id,
       TRY_CAST(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS user_id,
       nullif(f[2], '') AS gender,
       TRY_CAST(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS age,
       TRY_CAST(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS estimated_salary,
       TRY_CAST(regexp_extract(f[5], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS purchased
FROM (SELECT line_id, string_split(line, ',') AS f FROM ad_lines WHERE line_no <> 1 AND line <> '')
