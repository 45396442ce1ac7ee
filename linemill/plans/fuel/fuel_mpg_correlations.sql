SELECT column_name, nullif(corr(x, target), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, mpg AS target FROM {{fuel_records_load}}) UNPIVOT (
    x FOR column_name IN (mpg, cylinders, displacement, horsepower, weight, acceleration, modelyear)
)
GROUP BY column_name
