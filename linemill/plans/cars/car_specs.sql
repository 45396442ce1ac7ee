WITH fields AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
           ) AS f
    FROM car_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
SELECT line_id, f[1] AS make, f[2] AS fueltype, f[3] AS aspire, f[4] AS doors, f[5] AS body,
       f[6] AS drive, f[7] AS cylinders, f[8] AS hp, f[9] AS rpm, f[10] AS mpg_city,
       f[11] AS mpg_hwy, f[12] AS price
FROM fields
