WITH usage AS (
    SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_count,
           (SELECT count(*) FROM clean_documents WHERE clean_text <> '') AS n
    FROM filing_terms
    GROUP BY term
)
SELECT term, df, total_count, ln((1 + n) / (1 + df)) + 1 AS idf
FROM usage
WHERE df >= 3 AND df <= 0.85 * n
ORDER BY total_count DESC, term
LIMIT 8000
