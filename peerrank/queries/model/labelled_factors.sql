-- The rows of the training panel, with their engineered factors and their label.
SELECT *, CAST(fwd_6m_return > median(fwd_6m_return) OVER (PARTITION BY date, sector) AS INTEGER)
              AS outperforms
FROM engineered_factors
WHERE fwd_6m_return IS NOT NULL
