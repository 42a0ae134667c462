SELECT *, filed AS counts_from
FROM fundamental_factors JOIN (SELECT ticker, report_date, filed FROM first_filed_reports)
     USING (ticker, report_date)
QUALIFY report_date = max(report_date) OVER (PARTITION BY ticker, filed)
