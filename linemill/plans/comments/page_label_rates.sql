SELECT page_id, count(*) AS n_records,
       sum(hate)::BIGINT AS n_hate, sum(insult)::BIGINT AS n_insult,
       sum(obscene)::BIGINT AS n_obscene, sum(severe_toxic)::BIGINT AS n_severe_toxic,
       sum(threat)::BIGINT AS n_threat, sum(toxic)::BIGINT AS n_toxic,
       count(*) FILTER (hate + insult + obscene + severe_toxic + threat + toxic = 0) AS n_clean,
       (n_records - n_clean) / n_records AS abuse_rate
FROM {{comment_records_load}}
GROUP BY page_id
