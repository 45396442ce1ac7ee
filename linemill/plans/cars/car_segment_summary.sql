SELECT CASE grouping(make, body) WHEN 0 THEN 'body' WHEN 1 THEN 'make' ELSE 'all' END AS level,
       make, body,
       count(*) AS n_cars,
       count(*) FILTER (hp > 200) AS n_over_200,
       avg(hp) AS avg_hp,
       avg(mpg_city) AS avg_mpg_city,
       avg(price) AS avg_price
FROM {{measured_cars}}
GROUP BY ROLLUP (make, body)
