WITH payloads AS (
    SELECT 'cik_maps' AS source_table, CAST(map_id AS VARCHAR) AS record_key, payload FROM cik_maps
    UNION ALL SELECT 'company_facts', cik, payload FROM company_facts
    UNION ALL SELECT 'company_submissions', cik, payload FROM company_submissions
)
SELECT source_table, record_key,
       CASE WHEN regexp_matches(payload, '\S') THEN 'malformed' ELSE 'missing' END AS reason,
       coalesce(length(payload), 0) AS n_chars
FROM payloads
WHERE NOT coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false)
