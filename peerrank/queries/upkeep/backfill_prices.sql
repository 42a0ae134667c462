SELECT ticker, date, close, volume, 'daily' AS origin
FROM latest_quotes
UNION ALL
SELECT ticker, date, close, volume, 'sheet'
FROM unpivot_quote_sheets ANTI JOIN latest_quotes USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sheet_id DESC, line_no DESC) = 1
