SELECT max(call_date) AS call_date,
       count(*) AS n_calls,
       count(*) FILTER (correct) AS n_correct,
       n_correct / nullif(n_calls, 0) AS accuracy,
       count(*) FILTER (pred_prob >= 0.6) AS n_high,
       count(*) FILTER (pred_prob >= 0.6 AND correct) AS n_high_correct,
       n_high_correct / nullif(n_high, 0) AS high_accuracy
FROM snapshot_report
