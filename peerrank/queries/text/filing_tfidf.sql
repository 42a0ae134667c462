SELECT accession, pos, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY accession, pos)) AS weight
FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM filing_terms JOIN filing_vocabulary USING (term))
