"""Configuration for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from peerrank.columns import N_TOPICS


@dataclass(frozen=True)
class Settings:
    """Data scope, feature and model training parameters for a run.

    Attributes:
        run_date: End date of the price history (exclusive).
        price_start: Start date of the price history (inclusive).
        min_year: Earliest fiscal year of a fact and earliest year of a filing.
        max_filings: Maximum event filings scored per stock, in list order. None scores all.
        max_text_chars: Maximum length of the cleaned text per filing. None disables truncation.
        microcap_floor: Stock-months at or below this market cap are excluded from the panel.
        horizon_months: Forward return horizon in months.
        momentum_rows: Lookback windows of the three momentum factors, in trading days.
        volatility_rows: Lookback window for volatility, in trading days.
        min_returns: Minimum number of returns required to compute volatility.
        n_topics: Number of topics in the filing topic model.
        vocabulary_size: Maximum number of terms in the topic model's vocabulary.
        min_term_documents: Minimum document frequency of a vocabulary term, as a count.
        max_term_share: Maximum document frequency of a vocabulary term, as a fraction.
        wait_for_filing: Whether reports use values as first filed, effective on the filing date.
            Otherwise they include restatements and are effective on the period end date.
        wait_for_quarter_end: Whether a quarter's text features are available only once it ends.
            Otherwise they apply from its first day, which leaks March filings into January.
        min_rows_per_date: Months with fewer labelled rows are excluded from the ranking model.
        train_end: Last day of the backtest's training period.
        test_start: First day of the backtest's test period.
        half_life_months: Half-life of the time decay of training sample weights, in months.
        trials: Number of hyperparameter search trials.
        max_trees: Cap on the number of trees in every fit, for quick runs. None disables the cap.
        split_bins: Number of candidate split thresholds per feature.
        early_stopping: Whether each trial keeps only the trees that improve its validation score
            on the most recent rows.
        search_folds: Number of time-series cross-validation folds used to score each trial.
        validation_folds: Number of time-series folds used to validate the best trial.
        fold_gap_months: Gap in months before each fold's test set. If it is shorter than the
            horizon, training labels overlap the test period.
        importance_repeats: Number of permutations per feature for permutation importance.
        seed: Random seed for the topic model, search, trees and permutations.
    """

    run_date: date = field(default_factory=date.today)
    price_start: date = date(2010, 1, 1)
    min_year: int = 2010
    max_filings: int | None = 60
    max_text_chars: int | None = 6000
    microcap_floor: float = 300_000_000.0
    horizon_months: int = 6
    momentum_rows: tuple[int, int, int] = (63, 126, 252)
    volatility_rows: int = 126
    min_returns: int = 20
    n_topics: int = N_TOPICS
    vocabulary_size: int = 8000
    min_term_documents: int = 3
    max_term_share: float = 0.85
    wait_for_filing: bool = False
    wait_for_quarter_end: bool = False
    min_rows_per_date: int = 80
    train_end: date = date(2022, 12, 31)
    test_start: date = date(2023, 1, 1)
    half_life_months: float = 36.0
    trials: int = 50
    max_trees: int | None = None
    split_bins: int = 255
    early_stopping: bool = False
    search_folds: int = 3
    validation_folds: int = 8
    fold_gap_months: int = 0
    importance_repeats: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        if self.test_start <= self.train_end:
            raise ValueError(
                "test_start must lie after train_end, or rows would be on both sides"
            )
        if self.trials < 1:
            raise ValueError("the search needs at least one trial")
        if (
            min(
                *self.momentum_rows,
                self.volatility_rows,
                self.min_returns - 1,
                self.n_topics,
            )
            < 1
        ):
            raise ValueError(
                "windows and topics must be positive, and min_returns above 1"
            )

    def with_publication_lags(self) -> Settings:
        """Return a copy that lags reports, text features and labels to avoid look-ahead bias."""
        return replace(
            self,
            wait_for_filing=True,
            wait_for_quarter_end=True,
            fold_gap_months=self.horizon_months,
        )
