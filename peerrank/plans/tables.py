"""Names of the tables and artifacts that jobs write to a `TableStore`."""

# Stage outputs, in pipeline order.
FINANCIALS = "financials"
PRICES = "prices"
FUNDAMENTAL_FACTORS = "fundamental_factors"
PRICE_FACTORS = "price_factors"
TEXT_CACHE = "text_cache"
TEXT_LIMITS = "text_limits.json"
FILING_SENTIMENT = "filing_sentiment"
SENTIMENT_FEATURES = "sentiment_features"
MODEL_DATASET = "model_dataset"
PREDICTIONS = "predictions"
RANKING_MODEL = "ranking_model"
RANKING_IMPORTANCE = "ranking_importance"
RANKING_TRIALS = "ranking_trials"
CLASS_BALANCE = "class_balance"
VALIDATION_RECORD = "validation.json"
BACKTEST_RESULTS = "backtest_results"
BACKTEST_IMPORTANCE = "backtest_importance"
BACKTEST_TRIALS = "backtest_trials"
BACKTEST_SECTORS = "backtest_sectors"
BACKTEST_PARAMS = "backtest_params.json"
BACKTEST_REPORT = "backtest_report.txt"

# Rejected or skipped inputs, quarantined for review.
REJECTED_PAYLOADS = "rejected_payloads"
REJECTED_FACTS = "rejected_facts"
REJECTED_SUBMISSIONS = "rejected_submissions"
REJECTED_FROM_STREAM = "rejected_from_stream"
UNQUOTED_TICKERS = "unquoted_tickers"
SKIPPED_SHEET_TICKERS = "skipped_sheet_tickers"

# Updated incrementally with each batch.
LIVE_PRICES = "live_prices"
LIVE_PRICE_FACTORS = "live_price_factors"
LIVE_MONTH_ENDS = "live_month_ends"
LIVE_RECENT_PRICES = "live_recent_prices"
LIVE_MOMENTUM = "live_momentum"
LIVE_DOCUMENTS = "live_documents"
LIVE_FILINGS = "live_filings"
LIVE_QUARTERS = "live_quarters"
LIVE_HIT_RATES = "live_hit_rates"

# Written on demand.
FORECAST = "forecast"
FORECAST_PICKS = "forecast_picks"
FORECAST_MODEL = "forecast_model"
TOPIC_MODEL = "topic_model"
TRAINING_ROWS = "training_rows"
TEST_ROWS = "test_rows"
