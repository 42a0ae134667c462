SELECT ticker, call_date, sector, CAST(pred_prob >= 0.5 AS INTEGER) AS pred_class, correct, tier,
       CAST(round_even(100 * pred_prob, 0) AS BIGINT) AS whole_percent,
       IF(actual_class = 1, 'YES', 'NO') AS outperformed
FROM settled_calls
