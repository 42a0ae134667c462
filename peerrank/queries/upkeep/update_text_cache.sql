SELECT accession, cached_text, false AS is_new
FROM current_text_cache
UNION ALL
SELECT accession, clean_text, true
FROM resolve_documents JOIN clean_bodies USING (body)
WHERE clean_text <> ''
