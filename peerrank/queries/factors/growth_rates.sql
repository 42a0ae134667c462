SELECT ticker, report_date,
       revenue / nullif(lag(revenue, 4) OVER history, 0) - 1 AS revenue_yoy,
       known_income / nullif(lag(known_income, 4) OVER history, 0) - 1 AS income_yoy,
       known_assets / nullif(lag(known_assets, 4) OVER history, 0) - 1 AS asset_growth
FROM carried_financials
WINDOW history AS (PARTITION BY ticker ORDER BY report_date)
