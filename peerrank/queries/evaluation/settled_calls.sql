SELECT DISTINCT *, (pred_prob >= 0.5) = (actual_class = 1) AS correct,
       CASE WHEN pred_prob >= 0.6 THEN 'HIGH' WHEN pred_prob >= 0.45 THEN 'MED' ELSE 'LOW' END AS tier
FROM scored_calls
WHERE isfinite(pred_prob) AND isfinite(realized_return) AND actual_class IN (0, 1)
