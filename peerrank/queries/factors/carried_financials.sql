-- The financials with income and assets carried over gaps. Revenue is never null.
SELECT *,
       last_value(net_income IGNORE NULLS) OVER history AS known_income,
       last_value(total_assets IGNORE NULLS) OVER history AS known_assets
FROM build_financials
WINDOW history AS (PARTITION BY ticker ORDER BY report_date)
