SELECT *, report_date AS counts_from FROM fundamental_factors
