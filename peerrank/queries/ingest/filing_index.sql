WITH lists AS (
    SELECT cik, unnest(json_transform(
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.filings.recent'),
        '{"form": ["VARCHAR"], "filingDate": ["VARCHAR"], "items": ["VARCHAR"],
          "accessionNumber": ["VARCHAR"], "primaryDocument": ["VARCHAR"]}'))
    FROM company_submissions
), places AS (
    SELECT *, generate_subscripts(form, 1) AS i FROM lists
)
SELECT cik, CAST(i - 1 AS INTEGER) AS pos, form[i] AS form, filingDate[i] AS filing_date,
       coalesce(items[i], '') AS items, coalesce(accessionNumber[i], '') AS accession,
       coalesce(primaryDocument[i], '') AS primary_document
FROM places
WHERE i <= len(filingDate)
