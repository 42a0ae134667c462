SELECT ticker, report_date,
       net_income / nullif(total_assets, 0) AS roa,
       net_income / nullif(total_equity, 0) AS roe,
       operating_income / nullif(revenue, 0) AS operating_margin,
       total_debt / nullif(total_equity, 0) AS debt_to_equity,
       total_debt / nullif(total_assets, 0) AS debt_to_assets,
       current_assets / nullif(current_liabilities, 0) AS current_ratio,
       (net_income - operating_cashflow) / nullif(total_assets, 0) AS accrual_ratio
FROM build_financials
