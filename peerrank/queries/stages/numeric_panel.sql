-- The model dataset without its text features.
WITH traded AS (
    SELECT ticker, last_day(date) AS date, arg_max(COLUMNS(* EXCLUDE (ticker, date)), date)
    FROM price_factors
    GROUP BY 1, 2
), months AS (
    SELECT this.*, later.close / nullif(this.close, 0) - 1 AS fwd_6m_return
    FROM traded AS this
    LEFT JOIN traded AS later
      ON later.ticker = this.ticker AND later.date = last_day(this.date + INTERVAL 6 MONTH)
), reports AS (
    SELECT * FROM reports_from_period_end
), sizeable AS (
    SELECT months.*, reports.* EXCLUDE (ticker),
           close * shares_outstanding AS market_cap, ln(close * shares_outstanding) AS log_market_cap
    FROM months ASOF JOIN reports ON months.ticker = reports.ticker AND months.date >= counts_from
    WHERE close * shares_outstanding > 300000000
), filled AS (
    SELECT ticker, date, factor,
           coalesce(x, CASE WHEN factor IN ('revenue_yoy', 'income_yoy', 'asset_growth') THEN 0
                            WHEN factor <> 'vol_6m' THEN median(x) OVER (PARTITION BY date, factor)
                       END) AS x
    FROM sizeable UNPIVOT INCLUDE NULLS (x FOR factor IN (
        "return", mom_3m, mom_6m, mom_12m, vol_6m, roa, roe, operating_margin, debt_to_equity,
        debt_to_assets, current_ratio, revenue_yoy, income_yoy, asset_growth, accrual_ratio,
        log_market_cap))
), clipped AS (
    SELECT ticker, date, factor,
           CASE WHEN x IS NOT NULL THEN least(greatest(x, quantile_cont(x, 0.01) OVER peers),
                                              quantile_cont(x, 0.99) OVER peers) END AS x
    FROM filled
    WINDOW peers AS (PARTITION BY date, factor)
), wide AS (
    SELECT *
    FROM clipped PIVOT (max(x) FOR factor IN (
        'return', 'mom_3m', 'mom_6m', 'mom_12m', 'vol_6m', 'roa', 'roe', 'operating_margin',
        'debt_to_equity', 'debt_to_assets', 'current_ratio', 'revenue_yoy', 'income_yoy',
        'asset_growth', 'accrual_ratio', 'log_market_cap'))
)
SELECT ticker, date, close, volume, wide.* EXCLUDE (ticker, date, log_market_cap),
       market_cap, wide.log_market_cap, shares_outstanding, fwd_6m_return
FROM sizeable JOIN wide USING (ticker, date)
