WITH placed AS (
    SELECT *, quantile_cont(pred_prob, [0, 0.2, 0.4, 0.6, 0.8, 1]) OVER () AS edges FROM settled_calls
)
SELECT CAST(1 + len([edge FOR edge IN edges[2:5] IF edge + 1e-14 < pred_prob]) AS INTEGER) AS quintile,
       count(*) AS n_calls, 100 * avg(realized_return) AS mean_return_pct
FROM placed
WHERE list_unique(edges) = 6
GROUP BY quintile
