SELECT *,
       len(f) < 9 AS is_short,
       list_filter(
           [2, 3, 4, 6, 7, 8], lambda i: NOT regexp_full_match(f[i + 1], ' *([+-]?0+|\+?0*1) *')
       )[1] AS bad_field
FROM (SELECT *, string_split(line, ',') AS f FROM comment_lines)
