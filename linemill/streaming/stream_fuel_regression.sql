WITH tests AS (
    SELECT *, landed_at::DATE AS landed FROM {{fuel_records_load}} JOIN fuel_lines USING (line_id)
), training_rows AS (
    SELECT * FROM (SELECT DISTINCT landed AS model_key FROM tests) JOIN tests ON landed <= model_key
)
SELECT model_key AS landed_date, n_records,
       intercept, coef_acceleration, coef_displacement, coef_weight
FROM {{mpg_models}}
