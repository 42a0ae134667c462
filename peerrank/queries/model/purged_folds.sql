WITH folds AS (
    SELECT test_fold AS fold, count(*) AS n_test, min(row_index) AS first_row,
           min(date) AS test_start, max(date) AS test_end
    FROM time_series_folds
    WHERE test_fold IS NOT NULL
    GROUP BY test_fold
), earlier AS (
    SELECT folds.*, date, date_diff('month', date, test_start) >= 6 AS kept
    FROM folds JOIN time_series_folds ON row_index < first_row
)
SELECT fold, count(*) FILTER (kept) AS n_train, count(*) FILTER (NOT kept) AS n_purged, n_test,
       max(date) FILTER (kept) AS train_end, test_start, test_end
FROM earlier
GROUP BY fold, n_test, test_start, test_end
