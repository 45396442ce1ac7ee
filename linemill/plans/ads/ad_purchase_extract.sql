SELECT line_id, f[1] AS user_id, f[5] AS purchased, len(f)::INTEGER AS n_fields
FROM (SELECT line_id, string_split(line, ',') AS f FROM ad_lines)
