-- DuckDB cannot decode HTML escapes in general; this decodes the three that index pages use.
WITH table_rows AS (
    SELECT page_id, unnest(found) AS markup, generate_subscripts(found, 1) AS row_no
    FROM (
        SELECT page_id,
               regexp_extract_all(regexp_extract(html, '(?is)<table\b.*?</table>'),
                                  '(?is)<tr\b.*?</tr>') AS found
        FROM universe_pages)
), row_texts AS (
    SELECT page_id, row_no,
           [cell.regexp_replace('<[^>]*>', '', 'g')
                .replace('&nbsp;', chr(160)).replace('&#46;', '.').replace('&amp;', '&')
                .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR cell IN regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>')] AS cells
    FROM table_rows
)
SELECT replace(member.cells[list_position(header.cells, 'Symbol')], '.', '-') AS ticker,
       count(DISTINCT page_id) AS n_pages
FROM row_texts AS member JOIN row_texts AS header USING (page_id)
WHERE header.row_no = 1 AND member.row_no > 1 AND ticker <> ''
GROUP BY ticker
