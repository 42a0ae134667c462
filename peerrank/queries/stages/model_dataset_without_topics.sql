WITH quarters AS (
    SELECT *, IF((SELECT wait_for_quarter_end FROM run_settings),
                 last_day(date + INTERVAL 2 MONTH), date) AS counts_from
    FROM sentiment_features_without_topics
)
SELECT panel.* EXCLUDE (fwd_6m_return),
       coalesce(sentiment_avg, 0) AS sentiment_avg,
       coalesce(sentiment_bullish, 0.5) AS sentiment_bullish,
       coalesce(sentiment_bearish, 0.5) AS sentiment_bearish,
       coalesce(sentiment_vol, 0) AS sentiment_vol,
       coalesce(sentiment_count, 0) AS sentiment_count,
       fwd_6m_return
FROM numeric_panel AS panel ASOF LEFT JOIN quarters
  ON panel.ticker = quarters.ticker AND panel.date >= counts_from
