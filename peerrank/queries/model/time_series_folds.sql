WITH numbered AS (
    SELECT ticker, date, sector, row_number() OVER (ORDER BY date, ticker, sector) - 1 AS row_index,
           count(*) OVER () AS n, n // 9 AS t
    FROM outperformance_labels
)
SELECT ticker, date, sector, row_index,
       CAST(CASE WHEN row_index >= n - 8 * t THEN (row_index - (n - 8 * t)) // t + 1 END AS INTEGER)
           AS test_fold
FROM numbered
