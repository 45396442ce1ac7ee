SELECT tconst, titletype, primarytitle, startyear, runtimeminutes, genres,
       directors, writers, averagerating, numvotes
FROM {{current_titles}}
LEFT JOIN {{current_crew}} USING (tconst)
LEFT JOIN {{current_ratings}} USING (tconst)
