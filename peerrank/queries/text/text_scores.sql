-- The score and label of each distinct text among the cleaned documents and the filings.
WITH texts AS (
    SELECT text, row_number() OVER (ORDER BY text) AS id,
           [word FOR word IN regexp_split_to_array(lower(text), '\s+') IF length(word) > 1] AS words
    FROM (SELECT clean_text AS text FROM clean_documents
          UNION SELECT score_text FROM filing_score_text)
), tokens AS (
    SELECT id, generate_subscripts(words, 1) AS i, unnest(words) AS term,
           list_position(words, 'but') AS first_but
    FROM texts
    WHERE length(trim(text)) >= 5
), effects AS (
    SELECT id, i, first_but,
           CASE WHEN boosters.term IS NULL THEN valence END AS v0,
           IF(valence IS NULL, coalesce(boosters.weight, 0), 0) AS step,
           IF(valence IS NULL AND negators.term IS NOT NULL, -0.74e0, 1) AS factor
    FROM tokens
    LEFT JOIN merged_lexicon ON merged_lexicon.term = tokens.term
    LEFT JOIN lexicon_terms AS boosters ON boosters.term = tokens.term AND boosters.kind = 'booster'
    LEFT JOIN lexicon_terms AS negators ON negators.term = tokens.term AND negators.kind = 'negator'
), adjusted AS (
    SELECT id, i, first_but,
           (v0 + IF(v0 < 0, -1, 1) * lag(step, 1, 0) OVER w) * lag(factor, 1, 1) OVER w AS v1,
           (v1 + IF(v1 < 0, -1, 1) * lag(step, 2, 0) OVER w * 0.95) * lag(factor, 2, 1) OVER w AS v2,
           (v2 + IF(v2 < 0, -1, 1) * lag(step, 3, 0) OVER w * 0.9) * lag(factor, 3, 1) OVER w AS v3
    FROM effects
    WINDOW w AS (PARTITION BY id ORDER BY i)
), sums AS (
    SELECT id,
           sum(v3 * CASE WHEN i < first_but THEN 0.5 WHEN i > first_but THEN 1.5 ELSE 1 END) AS s
    FROM adjusted
    GROUP BY id
)
SELECT text, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment_score,
       CASE WHEN sentiment_score > 0.05 THEN 'positive'
            WHEN sentiment_score < -0.05 THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
FROM texts LEFT JOIN sums USING (id)
