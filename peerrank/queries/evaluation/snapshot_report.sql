SELECT sector,
       CAST(row_number() OVER (PARTITION BY sector ORDER BY pred_prob DESC, ticker) AS INTEGER)
           AS sector_rank,
       ticker, call_date, pred_prob, tier, realized_return, actual_class, correct
FROM settled_calls
WHERE sector IS NOT NULL
  AND call_date = (SELECT max(call_date) FROM (
      SELECT call_date FROM settled_calls GROUP BY call_date HAVING count(*) >= 20))
QUALIFY sector_rank <= 5
