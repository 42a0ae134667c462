SELECT sector,
       CAST(row_number() OVER (PARTITION BY sector ORDER BY mom_composite DESC NULLS LAST, ticker)
            AS INTEGER) AS sector_rank,
       ticker, date, mom_composite, mom_composite_rel
FROM engineered_factors
WHERE date = (SELECT max(date) FROM engineered_factors)
QUALIFY sector_rank <= 5
