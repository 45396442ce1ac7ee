SELECT tconst, averagerating, numvotes, exported_at, line_id FROM {{current_ratings}}
