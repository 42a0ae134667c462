WITH data_lines AS (
    SELECT sheet_id, ticker, close_at, volume_at, generate_subscripts(lines, 1) - 1 AS line_no,
           string_split(unnest(lines), ',') AS cells
    FROM sheet_columns
    WHERE close_at IS NOT NULL AND volume_at IS NOT NULL
), parsed AS (
    SELECT *, TRY_CAST(left(cells[1], 10) AS DATE) AS date,
           TRY_CAST(cells[close_at] AS DOUBLE) AS close,
           TRY_CAST(cells[volume_at] AS DOUBLE) AS traded
    FROM data_lines
    WHERE line_no > 0
)
SELECT sheet_id, CAST(line_no AS INTEGER) AS line_no, ticker, date,
       IF(length(cells[1]) > 19,
          CAST(make_timestamp(epoch_us(TRY_CAST(cells[1] AS TIMESTAMPTZ))) AS DATE), date) AS utc_date,
       close, CASE WHEN traded = floor(traded) THEN TRY_CAST(traded AS BIGINT) END AS volume
FROM parsed
WHERE date IS NOT NULL AND isfinite(close)
