SELECT regexp_replace(accession, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS accession,
       last(cached_text ORDER BY seq) AS cached_text,
       count(*) AS n_writes
FROM filing_text_cache
WHERE regexp_matches(accession, '[^\s\v\pZ]')
GROUP BY 1
