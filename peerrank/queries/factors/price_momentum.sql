SELECT ticker, date, close,
       close / nullif(lag(close, 1) OVER history, 0) - 1 AS "return",
       close / nullif(lag(close, 63) OVER history, 0) - 1 AS mom_3m,
       close / nullif(lag(close, 126) OVER history, 0) - 1 AS mom_6m,
       close / nullif(lag(close, 252) OVER history, 0) - 1 AS mom_12m
FROM latest_quotes
WINDOW history AS (PARTITION BY ticker ORDER BY date)
