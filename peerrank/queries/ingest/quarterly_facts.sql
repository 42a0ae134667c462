WITH field_tags (field, tag, preference) AS (VALUES
    ('revenue', 'Revenues', 1),
    ('revenue', 'RevenueFromContractWithCustomerExcludingAssessedTax', 2),
    ('revenue', 'SalesRevenueNet', 3),
    ('gross_profit', 'GrossProfit', 1),
    ('operating_income', 'OperatingIncomeLoss', 1),
    ('net_income', 'NetIncomeLoss', 1),
    ('total_assets', 'Assets', 1),
    ('current_assets', 'AssetsCurrent', 1),
    ('current_liabilities', 'LiabilitiesCurrent', 1),
    ('total_equity', 'StockholdersEquity', 1),
    ('total_debt', 'LongTermDebt', 1),
    ('operating_cashflow', 'NetCashProvidedByUsedInOperatingActivities', 1),
    ('shares_outstanding', 'CommonStockSharesOutstanding', 1)
), chosen_tags AS (
    SELECT cik, field, arg_min(tag, preference) AS tag
    FROM company_concepts JOIN field_tags USING (tag)
    GROUP BY cik, field
), chosen_facts AS (
    SELECT *
    FROM chosen_tags JOIN flatten_company_facts USING (cik, tag)
    WHERE unit IN ('USD', 'shares') OR unit_pos = 0
    QUALIFY rank() OVER (PARTITION BY cik, field ORDER BY unit <> 'USD', unit <> 'shares') = 1
)
SELECT cik, field, pos, CAST(period_end AS DATE) AS report_date, val,
       CASE WHEN strftime(TRY_CAST(filed AS DATE), '%Y-%m-%d') = filed
            THEN TRY_CAST(filed AS DATE) END AS filed
FROM chosen_facts
WHERE form = '10-Q'
  AND strftime(TRY_CAST(period_end AS DATE), '%Y-%m-%d') = period_end
  AND (fy IS NULL OR fy = 0 OR fy >= 2010)
