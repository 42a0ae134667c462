SELECT dataset.*, labelled_factors.* EXCLUDE (ticker, date, fwd_6m_return)
FROM model_dataset_without_topics AS dataset JOIN labelled_factors USING (ticker, date)
