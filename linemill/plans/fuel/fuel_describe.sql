SELECT column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM {{fuel_records_load}} UNPIVOT (x FOR column_name IN (mpg, cylinders))
GROUP BY column_name
