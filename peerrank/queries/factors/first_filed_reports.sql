WITH firsts AS (
    SELECT cik, report_date, min(filed) AS first_filed
    FROM quarterly_facts
    WHERE field = 'revenue'
    GROUP BY cik, report_date
), reports AS (
    SELECT ticker, report_date,
           last(val ORDER BY pos) FILTER (field = 'revenue') AS revenue,
           last(val ORDER BY pos) FILTER (field = 'gross_profit') AS gross_profit,
           last(val ORDER BY pos) FILTER (field = 'operating_income') AS operating_income,
           last(val ORDER BY pos) FILTER (field = 'net_income') AS net_income,
           last(val ORDER BY pos) FILTER (field = 'total_assets') AS total_assets,
           last(val ORDER BY pos) FILTER (field = 'current_assets') AS current_assets,
           last(val ORDER BY pos) FILTER (field = 'current_liabilities') AS current_liabilities,
           last(val ORDER BY pos) FILTER (field = 'total_equity') AS total_equity,
           last(val ORDER BY pos) FILTER (field = 'total_debt') AS total_debt,
           last(val ORDER BY pos) FILTER (field = 'operating_cashflow') AS operating_cashflow,
           last(val ORDER BY pos) FILTER (field = 'shares_outstanding') AS shares_outstanding,
           greatest(max(first_filed), report_date) AS public_from
    FROM matched_universe JOIN quarterly_facts USING (cik) JOIN firsts USING (cik, report_date)
    WHERE filed <= first_filed
    GROUP BY ticker, report_date
    HAVING revenue IS NOT NULL
)
SELECT * EXCLUDE (public_from), public_from AS filed
FROM reports AS this
WHERE NOT EXISTS (
    SELECT 1 FROM reports AS later
    WHERE later.ticker = this.ticker AND later.report_date > this.report_date
      AND later.public_from < this.public_from)
