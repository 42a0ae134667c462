WITH filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY ratio)) AS x) FROM clipped_ratio_values
), wide AS (
    SELECT *
    FROM filled PIVOT (max(CASE WHEN isfinite(x) THEN x END) FOR ratio IN (
        'roa', 'roe', 'operating_margin', 'debt_to_equity', 'debt_to_assets', 'current_ratio',
        'revenue_yoy', 'income_yoy', 'asset_growth', 'accrual_ratio'))
)
SELECT * FROM build_financials JOIN wide USING (ticker, report_date)
