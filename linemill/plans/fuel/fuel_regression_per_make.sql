WITH tests AS (
    SELECT lower(regexp_extract(name, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')) AS model_key, *
    FROM {{fuel_records_load}}
), makes AS (
    SELECT model_key, count(*) AS n FROM tests WHERE model_key <> '' GROUP BY model_key
), training_rows AS (
    SELECT * FROM tests JOIN makes USING (model_key) WHERE n >= 30
)
SELECT model_key AS make, n AS n_records,
       intercept, coef_acceleration, coef_displacement, coef_weight, r2
FROM makes
LEFT JOIN {{mpg_models}} USING (model_key)
