WITH codes AS (
    SELECT items, generate_subscripts(string_split(items, ','), 1) AS i,
           regexp_replace(unnest(string_split(items, ',')), '^\s+|\s+$', '', 'g') AS item_code
    FROM (SELECT DISTINCT items FROM selected_filings)
), described AS (
    SELECT items, string_agg(description, ' ' ORDER BY i) AS item_text
    FROM codes JOIN item_descriptions USING (item_code)
    WHERE description <> ''
    GROUP BY items
)
SELECT ticker, pos, date, accession,
       CASE WHEN cached_text <> '' THEN 'text' ELSE 'items' END AS score_source,
       coalesce(nullif(cached_text, ''), item_text, 'company filing announcement') AS score_text
FROM selected_filings
LEFT JOIN update_text_cache USING (accession)
LEFT JOIN described USING (items)
