WITH filled AS (
    SELECT ticker, report_date, sector, ratio,
           coalesce(x, median(x) OVER (PARTITION BY ratio, sector)) AS x
    FROM clipped_ratio_values JOIN sector_memberships USING (ticker)
)
SELECT *
FROM filled PIVOT (max(CASE WHEN isfinite(x) THEN x END) FOR ratio IN (
    'roa', 'roe', 'operating_margin', 'debt_to_equity', 'debt_to_assets', 'current_ratio',
    'revenue_yoy', 'income_yoy', 'asset_growth', 'accrual_ratio'))
