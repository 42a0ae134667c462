SELECT 'financials_not_empty' AS check_name, CAST(count(*) AS DOUBLE) AS observed,
       count(*) > 0 AS passed
FROM build_financials
UNION ALL
SELECT 'assets_scale', median(total_assets), coalesce(median(total_assets) > 1000, false)
FROM build_financials
UNION ALL
SELECT 'filings_not_empty', count(*), count(*) > 0
FROM selected_filings
