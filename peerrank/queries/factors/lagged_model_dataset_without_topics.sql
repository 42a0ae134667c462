-- Here run_settings means lagged_run_settings.
-- Here build_financials means first_filed_financials.
-- Here reports_from_period_end means reports_from_filing.
SELECT * FROM model_dataset_without_topics
