WITH ranges AS (
    SELECT actual_class, IF(min(pred_prob) = max(pred_prob), 0.5, 0) AS padding,
           min(pred_prob) - padding AS low, max(pred_prob) + padding AS high
    FROM settled_calls
    GROUP BY actual_class
), bins AS (
    SELECT actual_class, CAST(bin AS INTEGER) AS bin, low + (bin - 1) * (high - low) / 30 AS bin_start,
           IF(bin = 30, high, low + bin * (high - low) / 30) AS bin_end
    FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges)
)
SELECT bins.actual_class, bin, bin_start, bin_end, count(pred_prob) AS n_calls
FROM bins LEFT JOIN settled_calls AS calls
  ON calls.actual_class = bins.actual_class
 AND pred_prob >= bin_start AND (pred_prob < bin_end OR bin = 30)
GROUP BY ALL
