SELECT if(grouping(segment) = 1, 'all', 'segment') AS scope, segment,
       count(*) FILTER (logit > 0 AND label = 1) AS tp,
       count(*) FILTER (logit > 0 AND label = 0) AS fp,
       count(*) FILTER (logit <= 0 AND label = 1) AS fn,
       count(*) FILTER (logit <= 0 AND label = 0) AS tn,
       if(tp > 0, tp / (tp + fp), 0) AS precision_1,
       if(tp > 0, tp / (tp + fn), 0) AS recall_1,
       if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1
FROM $scored_training_rows
GROUP BY ROLLUP (segment)
