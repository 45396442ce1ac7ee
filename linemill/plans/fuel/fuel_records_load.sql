SELECT line_id, v[1] AS mpg, v[2] AS cylinders, v[3] AS displacement, v[4] AS horsepower,
       v[5] AS weight, v[6] AS acceleration, v[7] AS modelyear, f[8] AS name
FROM {{checked_fuel_lines}}
WHERE NOT is_header AND NOT is_short AND bad_field IS NULL
