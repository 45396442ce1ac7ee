WITH training_rows AS (SELECT 0 AS model_key, * FROM {{fuel_records_load}})
SELECT n_records, intercept, coef_acceleration, coef_displacement, coef_weight, r2,
       sqrt(mse) AS rmse
FROM {{mpg_models}}
