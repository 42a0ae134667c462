WITH changes AS (
    SELECT *,
           close / nullif(lag(close, 1) OVER history, 0) - 1 AS r1,
           close / nullif(lag(close, 63) OVER history, 0) - 1 AS r63,
           close / nullif(lag(close, 126) OVER history, 0) - 1 AS r126,
           close / nullif(lag(close, 252) OVER history, 0) - 1 AS r252
    FROM build_prices
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
), spreads AS (
    SELECT *, CASE WHEN count(r1) OVER recent >= 20 THEN stddev_samp(r1) OVER recent END AS spread
    FROM changes
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 125 PRECEDING)
), filled AS (
    SELECT ticker, date, close, volume,
           coalesce(r1, 0) AS r1, coalesce(r63, 0) AS r63,
           coalesce(r126, 0) AS r126, coalesce(r252, 0) AS r252,
           coalesce(spread, median(spread) OVER (PARTITION BY ticker)) AS spread
    FROM spreads
), bounds AS (
    SELECT ticker, quantile_cont(COLUMNS('^(r\d+|spread)$'), [0.01, 0.99]) FROM filled GROUP BY ticker
)
SELECT ticker, date, close, volume,
       least(greatest(f.r1, b.r1[1]), b.r1[2]) AS "return",
       least(greatest(f.r63, b.r63[1]), b.r63[2]) AS mom_3m,
       least(greatest(f.r126, b.r126[1]), b.r126[2]) AS mom_6m,
       least(greatest(f.r252, b.r252[1]), b.r252[2]) AS mom_12m,
       CASE WHEN f.spread IS NOT NULL
            THEN ln(greatest(least(greatest(f.spread, b.spread[1]), b.spread[2]), 1e-8))
       END AS vol_6m
FROM filled AS f JOIN bounds AS b USING (ticker)
