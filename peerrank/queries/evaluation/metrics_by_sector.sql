SELECT name AS sector, n_calls, auc, top_return,
       CAST(row_number() OVER (ORDER BY auc DESC, name) AS INTEGER) AS auc_rank
FROM grouped_call_metrics
WHERE kind = 'sector' AND n_calls >= 30 AND auc IS NOT NULL
