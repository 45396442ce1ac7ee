SELECT * FROM {{car_power_records}} WHERE hp > 200
