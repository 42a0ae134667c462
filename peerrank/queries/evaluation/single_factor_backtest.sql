WITH long AS (
    SELECT factor, x, outperforms, fwd_6m_return
    FROM labelled_factors UNPIVOT (x FOR factor IN (
        mom_reversal, quality_spread, earnings_quality, leverage_growth, mom_composite, roic_proxy))
    WHERE date >= DATE '2023-01-01'
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           quantile_cont(x, [0.2, 0.8]) OVER (PARTITION BY factor) AS cuts
    FROM long
    WINDOW rising AS (PARTITION BY factor ORDER BY x)
)
SELECT factor, count(*) AS n_rows,
       (avg(mean_rank) FILTER (outperforms = 1) - (sum(outperforms) + 1) / 2)
           / nullif(sum(1 - outperforms), 0) AS auc,
       avg(fwd_6m_return) FILTER (x >= cuts[2] - 1e-14) AS top_return,
       avg(fwd_6m_return) FILTER (x <= cuts[1] + 1e-14) AS bottom_return,
       top_return - bottom_return AS spread
FROM ranked
GROUP BY factor
