SELECT tier, count(*) AS n_calls, avg(pred_prob) AS mean_prob, avg(actual_class) AS outperform_rate,
       avg(CAST(correct AS INTEGER)) AS hit_rate, avg(realized_return) AS mean_return
FROM settled_calls
GROUP BY tier
