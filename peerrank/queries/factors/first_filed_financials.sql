SELECT * EXCLUDE (filed) FROM first_filed_reports
