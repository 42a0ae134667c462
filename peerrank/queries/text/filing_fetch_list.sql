SELECT accession, cik, primary_document,
       concat_ws('/', CAST(cik AS BIGINT), replace(accession, '-', ''),
                 primary_document) AS document_path,
       concat_ws('/', CAST(cik AS BIGINT), replace(accession, '-', ''),
                 replace(accession, '-', '') || '-index.json') AS index_path
FROM selected_filings ANTI JOIN current_text_cache USING (accession)
WHERE accession <> '' AND primary_document <> ''
QUALIFY row_number() OVER (PARTITION BY accession ORDER BY ticker, pos) = 1
