WITH corpus AS (
    SELECT ticker, pos, date, date <= DATE '2022-12-31' AS fitted,
           string_split(score_text, ' ') AS words
    FROM filing_score_text
    WHERE score_source = 'text'
), kept AS (
    SELECT ticker, pos, fitted, word,
           word || ' ' || lead(word) OVER (PARTITION BY ticker, pos ORDER BY i) AS pair
    FROM (SELECT * EXCLUDE (words), generate_subscripts(words, 1) AS i, unnest(words) AS word
          FROM corpus)
    WHERE length(word) > 1 AND word NOT IN (SELECT term FROM lexicon_terms WHERE kind = 'stop')
), occurrences AS (
    SELECT ticker, pos, fitted, unnest([word, pair]) AS term FROM kept
), vocabulary AS (
    SELECT term
    FROM occurrences
    WHERE fitted AND term IS NOT NULL
    GROUP BY term
    HAVING count(DISTINCT (ticker, pos))
           BETWEEN 3 AND 0.85 * (SELECT count(*) FROM corpus WHERE fitted)
    ORDER BY count(*) DESC, term
    LIMIT 8000
)
SELECT ticker, pos, date, count(DISTINCT term) AS known_terms
FROM corpus LEFT JOIN (SELECT * EXCLUDE (fitted) FROM occurrences SEMI JOIN vocabulary USING (term))
     USING (ticker, pos)
WHERE NOT fitted
GROUP BY ticker, pos, date
