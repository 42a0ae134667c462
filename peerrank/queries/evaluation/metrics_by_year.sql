SELECT CAST(name AS INTEGER) AS call_year, n_calls, auc, top_return
FROM grouped_call_metrics
WHERE kind = 'year' AND n_calls >= 50 AND auc IS NOT NULL
