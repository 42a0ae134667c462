-- One row per sheet and requested ticker, with the places of its two columns in the header.
WITH sheets AS (
    SELECT sheet_id, list_distinct(tickers) AS asked, regexp_split_to_array(sheet, '\r?\n') AS lines
    FROM quote_sheets
), requests AS (
    SELECT *, unnest(asked) AS ticker, string_split(lines[1], ',') AS titles FROM sheets
)
SELECT sheet_id, ticker, lines,
       list_position(titles, IF(len(asked) = 1, 'Close', ticker || '_Close')) AS close_at,
       list_position(titles, IF(len(asked) = 1, 'Volume', ticker || '_Volume')) AS volume_at
FROM requests
