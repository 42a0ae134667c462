WITH named AS (
    SELECT DISTINCT ON (accession) accession, doc_name, body
    FROM filing_fetch_list JOIN filing_documents USING (accession)
    WHERE doc_name = primary_document AND body IS NOT NULL
    ORDER BY pos
), indexed AS (
    SELECT DISTINCT ON (accession) accession, doc_name, body
    FROM filing_documents
    WHERE doc_type IN ('8-K', '8-K/A') OR doc_sequence = '1'
    ORDER BY pos
)
SELECT wanted.accession,
       CASE WHEN named.body IS NOT NULL THEN 'primary'
            WHEN indexed.body IS NOT NULL THEN 'index'
            ELSE 'none' END AS resolved_by,
       coalesce(named.doc_name, indexed.doc_name) AS doc_name,
       coalesce(named.body, indexed.body) AS body
FROM filing_fetch_list AS wanted
LEFT JOIN named ON named.accession = wanted.accession
LEFT JOIN indexed ON indexed.accession = wanted.accession AND indexed.body IS NOT NULL
