SELECT line_id, line FROM fuel_lines WHERE line NOT LIKE '%CYLINDERS%'
