-- The cleaned text of each distinct body. DuckDB cannot decode HTML escapes in general; this
-- decodes those by number and the few names that filings commonly use.
WITH pieces AS (
    SELECT body, generate_subscripts(string_split(body, '&'), 1) AS i,
           unnest(string_split(body, '&')) AS piece
    FROM (SELECT DISTINCT body FROM filing_documents WHERE body IS NOT NULL)
), escapes AS (
    SELECT *, regexp_extract(piece, '^(#?\w+);', 1) AS name,
           CASE WHEN name LIKE '#%' THEN chr(TRY_CAST('0' || name[2:] AS INTEGER))
                ELSE MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': '''',
                          'nbsp': chr(160), 'ldquo': '“', 'rdquo': '”', 'eacute': 'é'}[name]
           END AS meaning
    FROM pieces
), decoded AS (
    SELECT body,
           string_agg(IF(i = 1, piece, coalesce(meaning || piece[length(name) + 2:], '&' || piece)),
                      '' ORDER BY i) AS text
    FROM escapes
    GROUP BY body
)
SELECT body,
       regexp_replace(text, '<[^>]+>', ' ', 'g')
           .regexp_replace(concat_ws('|',
               'pursuant to',
               'in accordance with',
               'section \p{Nd}+',
               'exhibit \p{Nd}+',
               'form \p{Nd}+[-\pL\pN_]*',
               'securities exchange act',
               'herein by reference',
               'registrant',
               'signatur',
               'officer''s certificate',
               'underwriting agreement',
               'forward[^\n]looking statement',
               'safe harbor',
               'risk factor'), ' ', 'gi')
           .regexp_replace('[^A-Za-z]+', ' ', 'g')
           .trim().lower().left(6000) AS clean_text
FROM decoded
