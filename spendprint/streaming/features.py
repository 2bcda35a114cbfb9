"""Card features computed incrementally from a stream of cleaned purchases.

Each function processes all available data, stores the changes under ``name``, and returns the
updated feature table. Every micro-batch is pre-aggregated before the shuffle, so a high-volume card
or merchant does not cause task skew.
"""

from pyspark.sql import DataFrame

from spendprint.domain import CARD_ID_COL, MERCHANT_ID_COL
from spendprint.features import monthly
from spendprint.features.running import (
    IncrementalMerchantAttributes,
    IncrementalProfile,
)
from spendprint.sources.changelog import ChangeLog
from spendprint.sources.store import ROWS, Store
from spendprint.streaming.runner import process_available_batches


def track_card_profile(purchases: DataFrame, store: Store, name: str) -> DataFrame:
    """Update counts, amount statistics, first and last purchase and distinct merchants per card."""
    profile = IncrementalProfile(store, name)
    input_df = purchases.select(
        CARD_ID_COL,
        MERCHANT_ID_COL,
        "authorized_flag",
        "purchase_amount",
        "purchase_date",
    )
    process_available_batches(input_df, store, name, profile.add)
    return profile.read().drop("change")


def track_monthly_approval(purchases: DataFrame, store: Store, name: str) -> DataFrame:
    """Update the approval rate per card and month using a streaming aggregation in update mode.

    The cumulative sum is computed on read, so a late purchase rewrites only its own month.
    """
    approval_log = ChangeLog(store, name, {ROWS: [CARD_ID_COL, monthly.MONTH_COL]})
    process_available_batches(
        monthly.aggregate_monthly_approvals(purchases), store, name, approval_log.apply
    )
    return monthly.with_cumulative_rate(approval_log.read())


def track_repurchases(purchases: DataFrame, store: Store, name: str) -> DataFrame:
    """Update statistics on visits per merchant for each card and month.

    There are nearly as many visit counts as purchases, so they are kept only in the stored table
    rather than duplicated in streaming state.
    """
    visit_log = ChangeLog(
        store,
        name,
        {ROWS: [CARD_ID_COL, MERCHANT_ID_COL, monthly.MONTH_COL]},
        additive=True,
    )
    process_available_batches(
        purchases.select(CARD_ID_COL, MERCHANT_ID_COL, "purchase_date"),
        store,
        name,
        lambda batch_label, batch_df: visit_log.apply(
            batch_label, monthly.count_merchant_visits(batch_df)
        ),
    )
    return monthly.compute_visit_stats(
        visit_log.read(), ["count", "min", "max", "mean", "std"]
    )


def track_merchant_attributes(
    purchases: DataFrame, merchants: DataFrame, store: Store, name: str
) -> DataFrame:
    """Update sums and means of merchant attributes per card.

    The lookup join runs per micro-batch, so skewed merchant keys can be detected and salted.
    """
    totals = IncrementalMerchantAttributes(store, name, merchants)
    process_available_batches(
        purchases.select(CARD_ID_COL, MERCHANT_ID_COL), store, name, totals.add
    )
    return totals.read()
