SELECT line_id, make, body,
       TRY_CAST(regexp_extract(hp, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS hp,
       TRY_CAST(regexp_extract(mpg_city, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS mpg_city,
       TRY_CAST(regexp_extract(price, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS price
FROM {{car_specs}}
