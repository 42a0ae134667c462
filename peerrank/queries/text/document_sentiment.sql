SELECT accession, pos, sentiment_score, sentiment_label
FROM clean_documents JOIN text_scores ON text_scores.text = clean_text
