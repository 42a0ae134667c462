SELECT ticker, pos, filings.date, items, filings.accession, sentiment_label, sentiment_score,
       score_source
FROM selected_filings AS filings
JOIN filing_score_text USING (ticker, pos)
JOIN text_scores ON text_scores.text = score_text
