WITH flags AS (
    SELECT 'fundamental_factors' AS job, column_name, missing
    FROM (SELECT COLUMNS(*) IS NULL FROM fundamental_factors)
    UNPIVOT (missing FOR column_name IN (
        roa, roe, operating_margin, debt_to_equity, debt_to_assets, current_ratio,
        revenue_yoy, income_yoy, asset_growth, accrual_ratio))
    UNION ALL
    -- Text features are filled, so the dataset without them has the same nulls.
    SELECT 'model_dataset', column_name, missing
    FROM (SELECT COLUMNS(*) IS NULL FROM run_single_stage)
    UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
)
SELECT job, column_name, count(*) FILTER (missing) AS n_nulls, n_nulls / count(*) AS null_rate,
       null_rate > IF(job = 'model_dataset', 0, 0.05) AS flagged
FROM flags
GROUP BY job, column_name
