SELECT ticker FROM build_financials
EXCEPT
SELECT ticker FROM build_prices
