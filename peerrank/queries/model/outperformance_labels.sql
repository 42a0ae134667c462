SELECT ticker, date, sector, fwd_6m_return,
       median(fwd_6m_return) OVER (PARTITION BY date, sector) AS sector_median,
       CAST(fwd_6m_return > sector_median AS INTEGER) AS outperforms
FROM month_end_returns JOIN sector_memberships USING (ticker)
WHERE fwd_6m_return IS NOT NULL
