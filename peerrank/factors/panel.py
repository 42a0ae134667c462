"""Build the classifier's feature panel by adding sectors, composites and labels to the dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from peerrank.columns import SECTOR_RELATIVE_FACTORS, COMPOSITES, FORWARD_RETURN, LABEL
from peerrank.functions.sql import with_columns, literal
from peerrank.operators.cross_section import winsorize, zscores
from peerrank.operators.groups import Grouping
from peerrank.operators.joins import broadcast_if_small
from peerrank.operators.quantiles import quantiles_of, with_quantiles
from peerrank.operators.running import percentile_rank
from peerrank.operators.selection import conform_columns, latest_snapshot, top_per_group
from peerrank.runtime import materialize

TOP_K_PER_SECTOR = 5

# `_low_debt` is a stock's percentile rank within its month, highest for the lowest debt-to-assets.
COMPOSITE_FORMULAS = {
    "mom_reversal": "mom_3m - mom_12m",
    "quality_spread": "roe - roa",
    "earnings_quality": "-accrual_ratio",
    "leverage_growth": "debt_to_equity * coalesce(asset_growth, 0)",
    "mom_composite": "(mom_3m + mom_6m + mom_12m) / 3",
    "roic_proxy": "operating_margin * _low_debt",
}


def sector_memberships(sectors: DataFrame) -> DataFrame:
    """Return the distinct non-null (ticker, sector) pairs of a manually maintained sector list."""
    return sectors.select("ticker", "sector").dropna().distinct()


def attach_sectors(
    panel: DataFrame, sectors: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Join sectors to the panel rows dated on or before `cutoff`, if given.

    Each row is repeated for every sector of its ticker. Rows without a sector are dropped.
    """
    if cutoff is not None:
        panel = panel.filter(f"date <= {literal(cutoff)}")
    return panel.join(broadcast_if_small(sector_memberships(sectors)), "ticker")


def load_panel(
    stored_panel: DataFrame,
    sectors: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Conform a panel and sector list with legacy column names to the current schema and join them.

    Columns are renamed only through `aliases`, so that a three-month label is never mistaken for
    a six-month one.
    """
    panel = conform_columns(stored_panel, columns, aliases)
    if FORWARD_RETURN not in panel.columns:
        raise ValueError(
            f"no label column {FORWARD_RETURN} is left of {stored_panel.columns}"
        )
    return attach_sectors(
        panel, conform_columns(sectors, ["ticker", "sector"], aliases), cutoff
    )


def engineer_factors(
    panel: DataFrame, by_date: Grouping | Sequence[str] = ("date",)
) -> DataFrame:
    """Add six composite factors, winsorized per date, and ten sector-relative z-scores."""
    by_date = Grouping.of(panel, by_date)
    ranked = percentile_rank(
        panel, "debt_to_assets", "_low_debt", by_date, descending=True
    )
    composites = with_columns(ranked, **COMPOSITE_FORMULAS).drop("_low_debt")
    if not by_date.fits_one_task(panel):
        # Materialize so that the passes below do not each recompute the join behind the ranks.
        composites = materialize(composites, "composites")
    winsorized = winsorize(composites, COMPOSITES, by_date)
    return zscores(
        winsorized, SECTOR_RELATIVE_FACTORS, "_rel", _peer_groups(composites, by_date)
    )


def label_outperformance(
    panel: DataFrame, by_date: Grouping | Sequence[str] = ("date",)
) -> DataFrame:
    """Add `sector_median` and the label: 1 if the forward return is strictly above it.

    The label is null while the forward return is unknown.
    """
    peer_grouping = _peer_groups(panel, Grouping.of(panel, by_date))
    median = f"{quantiles_of(FORWARD_RETURN)}[0]"
    return with_columns(
        with_quantiles(panel, [FORWARD_RETURN], [0.5], peer_grouping),
        sector_median=median,
        **{LABEL: f"int({FORWARD_RETURN} > {median})"},
    ).drop(quantiles_of(FORWARD_RETURN))


def feature_panel(
    dataset: DataFrame, sectors: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return every stock-month that has a sector, with engineered factors and a label if known."""
    panel = attach_sectors(dataset, sectors, cutoff)
    by_date = Grouping.of(panel, ["date"])
    return label_outperformance(engineer_factors(panel, by_date), by_date)


def get_latest_features(dataset: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the `feature_panel` features for the latest date only, without the label."""
    return engineer_factors(latest_snapshot(attach_sectors(dataset, sectors)))


def filter_labelled(panel: DataFrame) -> DataFrame:
    """Keep rows with a known forward return, which can be used for training or evaluation."""
    return panel.filter(f"{FORWARD_RETURN} IS NOT NULL")


def top_k_by_sector(
    panel: DataFrame, score: str, k: int = TOP_K_PER_SECTOR
) -> DataFrame:
    """Return each sector's top `k` rows by score with `sector_rank`, breaking ties by ticker."""
    return top_per_group(
        panel, ["sector"], f"{score} DESC NULLS LAST, ticker", k, "sector_rank"
    )


def top_momentum_stocks(dataset: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each sector's top stocks by composite momentum in the latest month."""
    return top_k_by_sector(
        get_latest_features(dataset, sectors), "mom_composite"
    ).select(
        "sector", "sector_rank", "ticker", "date", "mom_composite", "mom_composite_rel"
    )


def _peer_groups(panel: DataFrame, by_date: Grouping) -> Grouping:
    """Group by date and sector, skipping the group size scan if each date fits in one task."""
    if by_date.fits_one_task(panel):
        return by_date.refine("sector")
    return Grouping.of(panel, [*by_date.keys, "sector"])
