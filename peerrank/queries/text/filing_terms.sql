WITH tokens AS (
    SELECT accession, pos, generate_subscripts(string_split(clean_text, ' '), 1) AS i,
           unnest(string_split(clean_text, ' ')) AS word
    FROM clean_documents
), kept AS (
    SELECT accession, pos, word,
           word || ' ' || lead(word) OVER (PARTITION BY accession, pos ORDER BY i) AS pair
    FROM tokens
    WHERE length(word) > 1 AND word NOT IN (SELECT term FROM lexicon_terms WHERE kind = 'stop')
)
SELECT accession, pos, term, count(*) AS tf
FROM (SELECT accession, pos, unnest([word, pair]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY accession, pos, term
