SELECT * EXCLUDE (fwd_6m_return),
       0e0 AS sentiment_avg, 0e0 AS sentiment_bullish, 0e0 AS sentiment_bearish,
       0e0 AS sentiment_vol, 0e0 AS sentiment_count,
       0e0 AS topic_0, 0e0 AS topic_1, 0e0 AS topic_2, 0e0 AS topic_3, 0e0 AS topic_4,
       0e0 AS topic_5, 0e0 AS topic_6, 0e0 AS topic_7, 0e0 AS topic_8, 0e0 AS topic_9,
       0e0 AS topic_10, 0e0 AS topic_11, 0e0 AS topic_12, 0e0 AS topic_13, 0e0 AS topic_14,
       fwd_6m_return
FROM numeric_panel
