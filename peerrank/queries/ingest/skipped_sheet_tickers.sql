SELECT sheet_id, ticker,
       CASE WHEN lines IS NULL THEN 'no sheet'
            WHEN close_at IS NULL THEN 'no close column'
            ELSE 'no volume column' END AS reason
FROM sheet_columns
WHERE close_at IS NULL OR volume_at IS NULL
