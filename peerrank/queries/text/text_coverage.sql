SELECT count(*) AS n_filings,
       count(*) FILTER (score_source = 'text') AS n_text,
       count(*) FILTER (score_source = 'items') AS n_items,
       n_text / nullif(n_filings, 0) AS text_share,
       n_text >= 50 AS enough_for_topics
FROM filing_score_text
