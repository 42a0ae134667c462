WITH grid AS (
    SELECT ticker, last_day(unnest(generate_series(
        date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH))) AS month_end
    FROM latest_quotes
    GROUP BY ticker
)
SELECT ticker, month_end AS date, close, volume,
       lead(close, 6) OVER (PARTITION BY ticker ORDER BY month_end) / nullif(close, 0) - 1
           AS fwd_6m_return
FROM grid LEFT JOIN stream_month_end_prices USING (ticker, month_end)
