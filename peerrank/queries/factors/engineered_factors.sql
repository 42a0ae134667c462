WITH ranked AS (
    SELECT *,
           CASE WHEN debt_to_assets IS NOT NULL THEN
               (rank() OVER (PARTITION BY date ORDER BY debt_to_assets DESC NULLS LAST)
                + (count(*) OVER (PARTITION BY date, debt_to_assets) - 1) / 2)
               / count(debt_to_assets) OVER (PARTITION BY date) END AS low_debt
    FROM numeric_panel JOIN sector_memberships USING (ticker)
), composites AS (
    SELECT ticker, date, sector, mom_3m, mom_6m, mom_12m, vol_6m, log_market_cap, roa, roe,
           mom_3m - mom_12m AS mom_reversal,
           roe - roa AS quality_spread,
           -accrual_ratio AS earnings_quality,
           debt_to_equity * coalesce(asset_growth, 0) AS leverage_growth,
           (mom_3m + mom_6m + mom_12m) / 3 AS mom_composite,
           operating_margin * low_debt AS roic_proxy
    FROM ranked
), clipped AS (
    SELECT ticker, date, sector, factor,
           CASE WHEN x IS NOT NULL AND factor IN (
                    'mom_reversal', 'quality_spread', 'earnings_quality', 'leverage_growth',
                    'mom_composite', 'roic_proxy')
                THEN least(greatest(x, quantile_cont(x, 0.01) OVER market),
                           quantile_cont(x, 0.99) OVER market)
                ELSE x END AS x
    FROM composites UNPIVOT INCLUDE NULLS (x FOR factor IN (COLUMNS(* EXCLUDE (ticker, date, sector))))
    WINDOW market AS (PARTITION BY date, factor)
), scored AS (
    SELECT * FROM clipped
    UNION ALL
    SELECT ticker, date, sector, factor || '_rel',
           IF(min(x) OVER peers = max(x) OVER peers, x - x, x - avg(x) OVER peers)
               / (stddev_samp(x) OVER peers + 1e-8)
    FROM clipped
    WINDOW peers AS (PARTITION BY date, sector, factor)
), wide AS (
    SELECT *
    FROM scored PIVOT (max(x) FOR factor IN (
        'mom_reversal', 'quality_spread', 'earnings_quality', 'leverage_growth', 'mom_composite',
        'roic_proxy', 'mom_3m_rel', 'mom_6m_rel', 'mom_12m_rel', 'vol_6m_rel', 'log_market_cap_rel',
        'roa_rel', 'roe_rel', 'mom_composite_rel', 'earnings_quality_rel', 'roic_proxy_rel'))
)
SELECT wide.*, fwd_6m_return FROM wide JOIN numeric_panel USING (ticker, date)
