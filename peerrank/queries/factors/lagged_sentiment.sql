WITH finished AS (
    SELECT *, last_day(date + INTERVAL 2 MONTH) AS quarter_end FROM quarterly_sentiment
)
SELECT months.ticker, months.date, finished.date AS quarter_start,
       coalesce(sentiment_avg, 0) AS sentiment_avg,
       coalesce(sentiment_bullish, 0.5) AS sentiment_bullish,
       coalesce(sentiment_bearish, 0.5) AS sentiment_bearish,
       coalesce(sentiment_vol, 0) AS sentiment_vol,
       coalesce(sentiment_count, 0) AS sentiment_count
FROM month_end_returns AS months ASOF LEFT JOIN finished
  ON months.ticker = finished.ticker AND months.date >= finished.quarter_end
