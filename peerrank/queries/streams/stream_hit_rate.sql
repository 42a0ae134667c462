SELECT call_date, sector, count(*) AS n_calls, avg(CAST(correct AS INTEGER)) AS hit_rate,
       count(*) FILTER (pred_prob >= 0.6) AS n_high,
       avg(CAST(correct AS INTEGER)) FILTER (pred_prob >= 0.6) AS high_hit_rate
FROM settled_calls
WHERE sector IS NOT NULL
GROUP BY call_date, sector
