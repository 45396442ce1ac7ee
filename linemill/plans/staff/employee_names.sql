SELECT line_id, name FROM {{employee_json_load}}
