WITH flags AS {{comment_labels}}
SELECT truth.label, guess.label AS predictor,
       count(*) FILTER (truth.flag = 0 AND guess.flag = 0) AS tn,
       count(*) FILTER (truth.flag = 0 AND guess.flag = 1) AS fp,
       count(*) FILTER (truth.flag = 1 AND guess.flag = 0) AS fn,
       count(*) FILTER (truth.flag = 1 AND guess.flag = 1) AS tp,
       (tp + tn) / count(*) AS accuracy,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM flags AS truth
JOIN flags AS guess ON truth.line_id = guess.line_id AND truth.label <> guess.label
GROUP BY 1, 2
