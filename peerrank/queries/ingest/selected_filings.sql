SELECT ticker, cik, pos, TRY_CAST(filing_date AS DATE) AS date, items, accession, primary_document
FROM cik_lookup JOIN filing_index USING (cik)
WHERE ticker IN (SELECT ticker FROM build_financials)
  AND form = '8-K'
  AND strftime(TRY_CAST(filing_date AS DATE), '%Y-%m-%d') = filing_date
  AND filing_date >= '2010'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos) <= 60
