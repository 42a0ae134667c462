-- The metrics of all calls, of each year, of each sector and of each date.
WITH grouped AS (
    SELECT 'all' AS kind, '' AS name, * FROM settled_calls
    UNION ALL SELECT 'year', CAST(year(call_date) AS VARCHAR), * FROM settled_calls
    UNION ALL SELECT 'sector', sector, * FROM settled_calls WHERE sector IS NOT NULL
    UNION ALL SELECT 'date', CAST(call_date AS VARCHAR), * FROM settled_calls
), ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           quantile_cont(pred_prob, 0.2) OVER (PARTITION BY kind, name) AS low_cut,
           quantile_cont(pred_prob, 0.8) OVER (PARTITION BY kind, name) AS high_cut
    FROM grouped
    WINDOW rising AS (PARTITION BY kind, name ORDER BY pred_prob)
)
SELECT kind, name, count(*) AS n_calls, CAST(sum(actual_class) AS DOUBLE) AS winners,
       (sum(mean_rank * actual_class) - winners * (winners + 1) / 2)
           / nullif(winners * (n_calls - winners), 0) AS auc,
       avg(CAST(correct AS INTEGER)) AS hit_rate,
       avg(realized_return) FILTER (pred_prob >= high_cut - 1e-14) AS top_return,
       avg(realized_return) FILTER (pred_prob <= low_cut + 1e-14) AS bottom_return,
       avg(realized_return) AS market_return
FROM ranked
GROUP BY kind, name
