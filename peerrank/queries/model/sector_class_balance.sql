SELECT 'sector' AS dimension, sector AS category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled_factors
GROUP BY sector
UNION ALL
SELECT 'outperforms', CAST(outperforms AS VARCHAR), count(*), count(*) / sum(count(*)) OVER ()
FROM labelled_factors
GROUP BY outperforms
