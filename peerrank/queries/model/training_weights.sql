SELECT ticker, date, sector, 0.1 * pow(2, (date - min(date) OVER ()) / 30.44 / 36) AS weight
FROM (SELECT * FROM outperformance_labels QUALIFY count(*) OVER (PARTITION BY date) >= 80)
