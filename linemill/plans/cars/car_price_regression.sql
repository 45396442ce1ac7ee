-- Cramer's rule on the deviations from each make's means; the slopes must be unique.
WITH deviations AS (
    SELECT line_id, make, price,
           hp - avg(hp) OVER by_make AS h,
           mpg_city - avg(mpg_city) OVER by_make AS m,
           price - avg(price) OVER by_make AS p
    FROM {{measured_cars}}
    WHERE make IS NOT NULL AND hp + mpg_city + price IS NOT NULL
    WINDOW by_make AS (PARTITION BY make)
), sums AS (
    SELECT *, sum(h * h) OVER () AS hh, sum(h * m) OVER () AS hm, sum(m * m) OVER () AS mm,
           sum(h * p) OVER () AS hp, sum(m * p) OVER () AS mp
    FROM deviations
)
SELECT line_id, make, price,
       price - p + (h * (hp * mm - mp * hm) + m * (mp * hh - hp * hm)) / (hh * mm - hm * hm)
           AS expected_price
FROM sums
