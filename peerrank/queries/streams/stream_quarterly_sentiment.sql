SELECT * EXCLUDE (sentiment_count) FROM quarterly_sentiment
