SELECT * EXCLUDE (line_id) FROM {{car_specs}}
