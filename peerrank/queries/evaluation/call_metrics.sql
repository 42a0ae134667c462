SELECT coalesce(n_calls, 0) AS n_calls, auc, hit_rate, top_return, bottom_return, market_return,
       top_return - bottom_return AS spread,
       CASE WHEN auc >= 0.6 THEN 'strong' WHEN auc >= 0.55 THEN 'decent'
            WHEN auc >= 0.52 THEN 'weak' WHEN auc < 0.52 THEN 'near-random' END AS grade
FROM (VALUES ('all')) AS wanted (kind) LEFT JOIN grouped_call_metrics USING (kind)
