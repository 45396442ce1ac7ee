WITH tests AS {{fuel_records_load}}, training_rows AS (
    SELECT *
    FROM (SELECT DISTINCT modelyear AS model_key FROM tests)
    JOIN tests ON modelyear < model_key
), scored AS (
    SELECT modelyear, mpg, coalesce(n_records, 0) AS n_train,
           intercept + coef_acceleration * acceleration + coef_displacement * displacement
               + coef_weight * weight AS prediction
    FROM tests
    LEFT JOIN {{mpg_models}} ON model_key = modelyear
)
SELECT modelyear, n_train,
       count(*) AS n_test,
       sqrt(avg((mpg - prediction) ** 2)) AS rmse,
       avg(prediction) AS mean_prediction,
       1 - avg((mpg - prediction) ** 2) / nullif(var_pop(mpg), 0) AS r2
FROM scored
GROUP BY modelyear, n_train
