SELECT source,
       count(*) AS n_lines,
       count(*) FILTER (verdict = 'header') AS n_dropped,
       n_lines - n_dropped AS n_data_lines,
       count(*) FILTER (verdict = 'record') AS n_records,
       n_data_lines - n_records AS n_rejected
FROM {{line_verdicts}}
GROUP BY source
