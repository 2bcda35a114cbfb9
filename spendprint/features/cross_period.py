"""Cross-period features that combine a card's historical and new-merchant purchases.

They are computed on a table that holds the profiles of both periods, prefixed ``hist_`` and
``new_``. A missing period or division by zero yields null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, HIST, NEW, PERIODS, TARGET_COL
from spendprint.functions.amounts import lifetime_value
from spendprint.operators.aggregate import Spec
from spendprint.operators.columns import add_prefix
from spendprint.operators.joins import join_blocks

# Profile statistics required by `period_total_exprs` and `variance_total_exprs`.
TOTALS_SPEC: Spec = {
    "purchase_date": ("min", "max"),
    "card_id": ("count",),
    "purchase_amount": ("sum", "mean", "max", "min"),
    "month_diff": ("mean",),
}
VARIANCE_TOTALS_SPEC: Spec = {
    **TOTALS_SPEC,
    "month_lag": ("mean",),
    "category_1": ("mean",),
    "installments": ("mean",),
    "duration": ("mean", "min", "max"),
    "amount_month_ratio": ("mean", "min", "max"),
}


def join_profiles(
    cards: DataFrame, profiles: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join each period's profile to the cards, prefixing its columns with the period."""
    blocks = (
        add_prefix(profile, f"{period}_", [CARD_ID_COL])
        for period, profile in profiles.items()
    )
    return join_blocks(cards, blocks, CARD_ID_COL, how)


def activation_gaps() -> dict[str, Column]:
    """Return calendar days from card activation to the first and last purchase in each period."""
    return {
        f"{period}_{label}_buy": F.datediff(
            f"{period}_purchase_date_{stat}", "first_active_month"
        )
        for period in PERIODS
        for label, stat in (("first", "min"), ("last", "max"))
    }


def period_total_exprs() -> dict[str, Column]:
    """Return expressions for counts and amounts summed across periods, plus lifetime values."""
    return {
        "card_id_cnt_total": _sum_across_periods("card_id_count"),
        "purchase_amount_total": _sum_across_periods("purchase_amount_sum"),
        **_sum_stats_across_periods("purchase_amount", "mean", "max", "min"),
        **{f"sum_{name}": expr for name, expr in _lifetime_values().items()},
    }


def variance_total_exprs() -> dict[str, Column]:
    """Return the extended set of sums and new-to-history ratios for the variance profile."""
    return {
        "card_id_cnt_total": _sum_across_periods("card_id_count"),
        "card_id_cnt_ratio": _new_to_hist_ratio("card_id_count"),
        "purchase_amount_total": _sum_across_periods("purchase_amount_sum"),
        **_sum_stats_across_periods("purchase_amount", "mean", "max", "min"),
        "purchase_amount_ratio": _new_to_hist_ratio("purchase_amount_sum"),
        **_sum_stats_across_periods("month_diff", "mean"),
        "month_diff_ratio": _new_to_hist_ratio("month_diff_mean"),
        **_sum_stats_across_periods("month_lag", "mean"),
        **_sum_stats_across_periods("category_1", "mean"),
        **_sum_stats_across_periods("installments", "mean"),
        "price_mean": F.try_divide(
            _sum_across_periods("purchase_amount_mean"),
            _sum_across_periods("installments_mean"),
        ),
        **_sum_stats_across_periods("duration", "mean", "min", "max"),
        **_sum_stats_across_periods("amount_month_ratio", "mean", "min", "max"),
        **_lifetime_values(),
    }


def build_variance_matrix(
    cards: DataFrame, profiles: Mapping[str, DataFrame], with_profiles: bool = False
) -> DataFrame:
    """Compute `activation_gaps` and `variance_total_exprs` for every card id in any input.

    The ``listed`` column flags ids that are present in ``cards``.
    """
    listed_df = cards.select(
        CARD_ID_COL, "first_active_month", TARGET_COL, F.lit(True).alias("listed")
    )
    joined_df = join_profiles(listed_df, profiles, "full")
    feature_exprs = {**activation_gaps(), **variance_total_exprs()}
    return joined_df.select(
        CARD_ID_COL,
        F.isnotnull("listed").alias("listed"),
        TARGET_COL,
        *(expr.alias(name) for name, expr in feature_exprs.items()),
        *(
            name
            for name in joined_df.columns
            if with_profiles and name not in listed_df.columns
        ),
    )


def _sum_across_periods(name: str) -> Column:
    return F.col(f"{NEW}_{name}") + F.col(f"{HIST}_{name}")


def _sum_stats_across_periods(column: str, *stats: str) -> dict[str, Column]:
    return {
        f"{column}_{stat}": _sum_across_periods(f"{column}_{stat}") for stat in stats
    }


def _new_to_hist_ratio(name: str) -> Column:
    return F.try_divide(f"{NEW}_{name}", f"{HIST}_{name}")


def _lifetime_values() -> dict[str, Column]:
    hist_clv, new_clv = (lifetime_value(f"{period}_") for period in PERIODS)
    return {
        "hist_clv": hist_clv,
        "new_clv": new_clv,
        "clv_ratio": F.try_divide(new_clv, hist_clv),
    }
