SELECT lower(gender) AS gender,
       TRY_CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
       count(*) AS n_responses,
       sum(purchased)::BIGINT AS n_purchases,
       avg(purchased) AS purchase_rate,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (purchased = 1) AS n_buyers
FROM {{ad_records_load}}
WHERE purchased IN (0, 1)
GROUP BY 1, 2
