-- One row per company and tag, with the tag's units as JSON.
WITH documents_read AS (
    SELECT cik,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.facts."us-gaap"') AS gaap
    FROM company_facts
)
SELECT cik, unnest(json_keys(gaap)) AS tag,
       json_extract(unnest(json_extract(gaap, '$.*')), '$.units') AS units
FROM documents_read
