SELECT ticker, CAST(date_trunc('quarter', date) AS DATE) AS date,
       count(*) AS n_filings,
       avg(sentiment_score) AS sentiment_avg,
       avg(CAST(sentiment_label = 'positive' AS INTEGER)) AS sentiment_bullish,
       avg(CAST(sentiment_label = 'negative' AS INTEGER)) AS sentiment_bearish,
       coalesce(stddev_samp(sentiment_score), 0) AS sentiment_vol,
       ln(1 + count(*)) AS sentiment_count,
       avg(CAST(score_source = 'text' AS INTEGER)) AS text_coverage
FROM filing_sentiment
GROUP BY 1, 2
