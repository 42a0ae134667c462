WITH chosen AS (
    SELECT ticker, date, field, report_date, val
    FROM month_end_returns JOIN matched_universe USING (ticker)
    LEFT JOIN quarterly_facts AS facts ON facts.cik = matched_universe.cik AND filed <= date
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date, field ORDER BY report_date DESC, filed DESC, pos DESC) = 1
)
SELECT ticker, date,
       max(report_date) FILTER (field = 'revenue') AS report_date,
       max(val) FILTER (field = 'revenue') AS revenue,
       max(val) FILTER (field = 'gross_profit') AS gross_profit,
       max(val) FILTER (field = 'operating_income') AS operating_income,
       max(val) FILTER (field = 'net_income') AS net_income,
       max(val) FILTER (field = 'total_assets') AS total_assets,
       max(val) FILTER (field = 'current_assets') AS current_assets,
       max(val) FILTER (field = 'current_liabilities') AS current_liabilities,
       max(val) FILTER (field = 'total_equity') AS total_equity,
       max(val) FILTER (field = 'total_debt') AS total_debt,
       max(val) FILTER (field = 'operating_cashflow') AS operating_cashflow,
       max(val) FILTER (field = 'shares_outstanding') AS shares_outstanding
FROM chosen
GROUP BY ticker, date
