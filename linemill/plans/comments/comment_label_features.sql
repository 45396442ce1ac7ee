-- The labels' feature order is also their alphabetical order.
WITH flags AS {{comment_labels}}, others AS (
    SELECT own.line_id, own.label, own.flag AS target, other.flag,
           1000 + row_number() OVER (PARTITION BY own.line_id, own.label ORDER BY other.label)
               AS place
    FROM flags AS own
    JOIN flags AS other ON own.line_id = other.line_id AND own.label <> other.label
), label_part AS (
    SELECT line_id, label, target, sum(flag) AS n_flags, sum(flag * place) AS flag_places,
           string_agg(flag, '' ORDER BY place) AS other_labels
    FROM others
    GROUP BY line_id, label, target
), text_part AS (
    SELECT line_id, count(*) FILTER (weight <> 0) AS n_weights, sum(weight) AS weights,
           sum(weight * (bucket + 1)) AS weight_places
    FROM {{comment_tfidf}}
    GROUP BY line_id
)
SELECT line_id, label, target,
       (coalesce(n_weights, 0) + n_flags)::INTEGER AS n_nonzero,
       coalesce(weights, 0) + n_flags AS feature_sum,
       coalesce(weight_places, 0) + flag_places AS position_sum,
       other_labels
FROM label_part
LEFT JOIN text_part USING (line_id)
