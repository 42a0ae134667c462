SELECT DISTINCT ticker, sector FROM ticker_sectors WHERE ticker IS NOT NULL AND sector IS NOT NULL
