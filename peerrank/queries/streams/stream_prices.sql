SELECT ticker, date, close, volume FROM latest_quotes
