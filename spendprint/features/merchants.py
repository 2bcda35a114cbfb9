"""Per-card merchant features, with each merchant weighted by the card's purchase count there."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    MERCHANT_ID_COL,
    MERCHANT_COUNT_SCALE,
    MERCHANT_WINDOWS,
    ROW_NUMBER_COL,
)
from spendprint.functions.amounts import restore_scale
from spendprint.operators.aggregate import Spec, aggregate, measure_integer_spans
from spendprint.operators.joins import first_per_key, lookup_join, estimate_table_bytes
from spendprint.operators.skew import Groups, clear_key_order
from spendprint.session import BROADCAST_BYTES, limit, run_in_parallel

_COUNT_COLS = ("numerical_1", "numerical_2")
# Avoids division by zero in the sales rate of a merchant without purchases.
_RATE_SMOOTHING = 1e-9
_PURCHASE_COUNT_COL = "purchases"

SCORES_SPEC: Spec = {
    **{name: ("nunique", "std", "min", "max") for name in _COUNT_COLS},
    **{f"avg_rate_lag{months}": ("sum", "std") for months in MERCHANT_WINDOWS},
    **{f"active_months_lag{months}": ("sum", "std") for months in MERCHANT_WINDOWS},
}
ATTRIBUTES_SPEC: Spec = {
    name: ("sum", "mean") for name in (*_COUNT_COLS, "category_1", "category_4")
}
ACTIVITY_SPEC: Spec = {
    "most_recent_sales_range": ("nunique",),
    "most_recent_purchases_range": ("nunique",),
    **{
        f"{metric}_lag{months}": ("nunique", "sum", "mean", "std")
        for months in MERCHANT_WINDOWS
        for metric in ("avg_sales", "avg_purchases", "active_months")
    },
}


def deduplicate_merchants(merchants: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return one row per merchant, with ``columns`` taken from its first record."""
    return first_per_key(
        merchants.select(MERCHANT_ID_COL, ROW_NUMBER_COL, *columns),
        [MERCHANT_ID_COL],
        ROW_NUMBER_COL,
    ).drop(ROW_NUMBER_COL)


def enrich(
    purchases: DataFrame,
    merchant_lookup: DataFrame,
    zero_fill_cols: Collection[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Join purchases to deduplicated merchants, filling nulls in ``zero_fill_cols`` with 0."""
    enriched = lookup_join(purchases, merchant_lookup, [MERCHANT_ID_COL], size)
    return enriched.fillna(0, list(zero_fill_cols)) if zero_fill_cols else enriched


class MerchantVisits(NamedTuple):
    """Cards joined to their merchants' attributes, shared by all merchant features.

    If set, ``weight`` names the column holding the number of purchases each row represents.
    """

    rows: DataFrame
    weight: str | None
    cards: Groups
    spans: Mapping[str, int | None]

    def per_card(self, spec: Spec) -> DataFrame:
        """Aggregate merchant attributes over each card's purchases."""
        agg_hints = {"spans": self.spans, "like": self.cards}
        return aggregate(
            self.rows, [CARD_ID_COL], spec, weight=self.weight, **agg_hints
        )


def build_merchant_visits(
    card_groups: Groups, merchants: DataFrame, specs: Sequence[Spec]
) -> MerchantVisits:
    """Build the `MerchantVisits` that ``specs`` require from purchases grouped by card.

    If the specs need several passes, purchases are first pre-aggregated to materialized counts per
    card and merchant. The join result is also materialized if it requires a shuffle.
    """
    spark = merchants.sparkSession
    rate_exprs = {
        f"avg_rate_lag{months}": F.try_divide(
            f"avg_sales_lag{months}",
            F.col(f"avg_purchases_lag{months}") + _RATE_SMOOTHING,
        )
        for months in MERCHANT_WINDOWS
    }
    columns = dict.fromkeys(name for spec in specs for name in spec)
    merchant_lookup = deduplicate_merchants(merchants.withColumns(rate_exprs), columns)
    nunique_cols = [
        name for spec in specs for name, stats in spec.items() if "nunique" in stats
    ]
    if len(specs) == 1 and not nunique_cols:
        return MerchantVisits(
            enrich(
                card_groups.rows.select(CARD_ID_COL, MERCHANT_ID_COL), merchant_lookup
            ),
            None,
            card_groups,
            {},
        )

    def count_pairs() -> DataFrame:
        salted_pairs = card_groups.rows.select(
            CARD_ID_COL, MERCHANT_ID_COL, card_groups.salt().alias("_salt")
        )
        counts = salted_pairs.groupBy(*salted_pairs.columns).agg(
            F.count("*").alias(_PURCHASE_COUNT_COL)
        )
        return card_groups.materialize(clear_key_order(counts.drop("_salt")))

    # Measure value ranges on the merchant table: it covers every joined value and is far smaller.
    pair_counts, lookup_bytes, spans = run_in_parallel(
        spark,
        count_pairs,
        lambda: estimate_table_bytes(merchant_lookup),
        lambda: measure_integer_spans(_restore_count_scale(merchants), nunique_cols),
    )
    visits = enrich(pair_counts, merchant_lookup, size=lookup_bytes)
    if lookup_bytes > limit(spark, BROADCAST_BYTES):
        visits = card_groups.materialize(visits)
    return MerchantVisits(visits, _PURCHASE_COUNT_COL, card_groups, spans)


def merchant_scores(visits: MerchantVisits) -> DataFrame:
    """Aggregate merchant size, sales per purchase and active months for each card."""
    return visits._replace(rows=_restore_count_scale(visits.rows)).per_card(SCORES_SPEC)


def merchant_attributes(
    visits: MerchantVisits, missing_as_zero: bool = False
) -> DataFrame:
    """Sum and average merchant attributes per card, skipping nulls unless ``missing_as_zero``."""
    if missing_as_zero:
        visits = visits._replace(rows=visits.rows.fillna(0, list(ATTRIBUTES_SPEC)))
    return visits.per_card(ATTRIBUTES_SPEC)


def merchant_activity(visits: MerchantVisits) -> DataFrame:
    """Aggregate merchant diversity and recent sales, purchases and active months for each card."""
    return visits.per_card(ACTIVITY_SPEC)


def _restore_count_scale(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: restore_scale(name, MERCHANT_COUNT_SCALE) for name in _COUNT_COLS}
    )
