SELECT * EXCLUDE (n_filings) REPLACE (
    least(greatest(sentiment_avg, quantile_cont(sentiment_avg, 0.01) OVER ()),
          quantile_cont(sentiment_avg, 0.99) OVER ()) AS sentiment_avg,
    least(greatest(sentiment_vol, quantile_cont(sentiment_vol, 0.01) OVER ()),
          quantile_cont(sentiment_vol, 0.99) OVER ()) AS sentiment_vol)
FROM quarterly_sentiment
