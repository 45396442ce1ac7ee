SELECT label, sum(flag)::BIGINT AS n_positive,
       nullif(corr(flag, toxic), 'NaN'::DOUBLE) AS correlation
FROM {{comment_labels}}
JOIN {{comment_records_load}} USING (line_id)
GROUP BY label
