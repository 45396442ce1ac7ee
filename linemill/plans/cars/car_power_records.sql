SELECT line_id, f[1] AS make, f[5] AS body, hp
FROM {{checked_car_lines}}
WHERE NOT is_header AND hp IS NOT NULL
