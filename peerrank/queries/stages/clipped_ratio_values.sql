-- One row per report and ratio, clipped over the whole table and not yet filled.
WITH ratios AS (
    SELECT ticker, report_date,
           net_income / total_assets AS roa,
           net_income / total_equity AS roe,
           operating_income / revenue AS operating_margin,
           total_debt / total_equity AS debt_to_equity,
           total_debt / total_assets AS debt_to_assets,
           current_assets / current_liabilities AS current_ratio,
           revenue / lag(revenue, 4) OVER history - 1 AS revenue_yoy,
           known_income / lag(known_income, 4) OVER history - 1 AS income_yoy,
           known_assets / lag(known_assets, 4) OVER history - 1 AS asset_growth,
           (net_income - operating_cashflow) / total_assets AS accrual_ratio
    FROM carried_financials
    WINDOW history AS (PARTITION BY ticker ORDER BY report_date)
), long AS (
    SELECT ticker, report_date, ratio, CASE WHEN NOT isnan(raw) THEN raw END AS x
    FROM ratios UNPIVOT INCLUDE NULLS (raw FOR ratio IN (COLUMNS(* EXCLUDE (ticker, report_date))))
), bounds AS (
    SELECT ratio, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high
    FROM long GROUP BY ratio
)
SELECT ticker, report_date, ratio,
       CASE WHEN isfinite(low) AND x < low THEN low
            WHEN isfinite(high) AND x > high THEN high ELSE x END AS x
FROM long JOIN bounds USING (ratio)
