"""Catalog of feature blocks: named, separately stored feature groups with one row per card."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spendprint.domain import (
    CARD_ID_COL,
    HIST,
    INSTALLMENT_COUNTS,
    MONTH_LAGS,
    NEW,
    PERIODS,
    SCORING_DAY,
)
from spendprint.features import (
    encodings,
    layouts,
    merchants,
    monthly,
    profiles,
    shares,
    trailing,
)
from spendprint.features.shared import SharedPurchases
from spendprint.functions.naming import format_level_name
from spendprint.operators.aggregate import SUM_MEAN_STD, Spec, output_names
from spendprint.operators.columns import remove_prefix
from spendprint.operators.joins import join_blocks, union_with_source
from spendprint.operators.tally import Tally

# Builds an aggregation from a period's purchases and the required model columns.
AggregationFactory = Callable[[SharedPurchases, Collection[str]], Tally]


@dataclass(frozen=True)
class BlockPart:
    """A single table within a feature block.

    ``build`` takes the cleaned purchases for ``period``, followed by their minimum amount if the
    part is ``logarithmic``. To share work with other parts, it can take an intermediate result
    instead: the aggregation output if ``tally`` is set, or the corresponding `MerchantVisits` if
    ``merchant_spec`` is set.

    ``model_columns`` lists the columns the part contributes to the training matrix, if any, so a
    model can determine which parts it needs without building them.
    """

    period: str
    prefix: str
    build: Callable[..., DataFrame] = lambda df: df
    model_columns: Sequence[str] = ()
    tally: AggregationFactory | None = None
    merchant_spec: Spec | None = None
    logarithmic: bool = False

    @property
    def features(self) -> list[str]:
        """The part's prefixed column names in the training matrix."""
        return [self.prefix + name for name in self.model_columns]

    @property
    def tables(self) -> list[str]:
        """The input tables that the part depends on."""
        return [
            f"{self.period}_transactions",
            *(["merchants"] if self.merchant_spec else []),
        ]


@dataclass(frozen=True)
class Block:
    """A group of parts that are overwritten together.

    Parts with the same schema are unioned, with ``stacked_by`` as the discriminator column.
    Otherwise they are joined on card id.
    """

    parts: Mapping[str, BlockPart]
    stacked_by: str | None = None

    def as_one_table(self, part_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Join or union all parts into a single DataFrame."""
        if self.stacked_by is None:
            first, *others = (part_dfs[name] for name in self.parts)
            return join_blocks(first, others, CARD_ID_COL, "full")
        unprefixed_dfs = {
            name: remove_prefix(part_dfs[name], part.prefix, [CARD_ID_COL])
            for name, part in self.parts.items()
        }
        return union_with_source(unprefixed_dfs, self.stacked_by)


def _make_block(parts: Iterable[BlockPart], stacked: bool = True) -> Block:
    return Block({part.period: part for part in parts}, "period" if stacked else None)


def _make_two_period_block(**part_kwargs: object) -> Block:
    return _make_block(
        BlockPart(period, f"{period}_", **part_kwargs) for period in PERIODS
    )


def _make_single_part_block(part: BlockPart) -> Block:
    return _make_block([part], stacked=False)


def _make_static_agg_factory(
    build_agg: Callable[..., Tally], *args: object
) -> AggregationFactory:
    """Create a factory for an aggregation whose definition does not depend on the purchases."""
    return lambda _, columns: (
        build_agg(*args).only(columns) if columns else build_agg(*args)
    )


def _make_flag_block(flags: Mapping[str, str]) -> Block:
    return _make_two_period_block(
        tally=_make_static_agg_factory(shares.flag_shares, flags),
        model_columns=_get_summary_columns(flags),
    )


def _make_lag_block(
    build_agg: Callable[..., Tally], hist_model_columns: Sequence[str] = ()
) -> Block:
    parts = [
        BlockPart(
            HIST,
            "hist_",
            tally=_make_static_agg_factory(build_agg, MONTH_LAGS[HIST]),
            model_columns=hist_model_columns,
        ),
        BlockPart(
            NEW, "new_", tally=_make_static_agg_factory(build_agg, MONTH_LAGS[NEW])
        ),
    ]
    return _make_block(parts, stacked=False)


def _make_installments_part(
    period: str, stats: Sequence[str], columns: Sequence[str] = ()
) -> BlockPart:
    agg_factory = _make_static_agg_factory(layouts.amount_by_installments, stats)
    return BlockPart(
        period, f"{period}_", layouts.cards_with_any_cell, columns, agg_factory
    )


def _make_authorization_part(prefix: str, approved: bool) -> BlockPart:
    build_profile = partial(profiles.authorization_side, approved=approved)
    columns = profiles.get_profile_columns(profiles.AUTHORIZATION_PROFILE_SPEC)
    return BlockPart(HIST, prefix, build_profile, columns, profiles.authorization_tally)


def _get_summary_columns(columns: Iterable[str]) -> list[str]:
    return output_names(dict.fromkeys(columns, SUM_MEAN_STD))


BLOCKS = {
    "card_profile": _make_two_period_block(
        tally=profiles.card_tally,
        build=partial(profiles.with_recency, as_of=SCORING_DAY),
        model_columns=profiles.get_profile_columns(profiles.CARD_PROFILE_SPEC),
    ),
    "profile_by_authorization": Block(
        {
            "approved": _make_authorization_part("y_hist_auth_", approved=True),
            "declined": _make_authorization_part("n_hist_auth_", approved=False),
        },
        stacked_by="outcome",
    ),
    "holiday_shares": _make_block(
        BlockPart(
            period,
            f"{period}_",
            tally=_make_static_agg_factory(shares.holiday_shares, holidays),
            model_columns=[f"{name}_mean" for name in holidays],
        )
        for period, holidays in shares.PERIOD_HOLIDAYS.items()
    ),
    "category_shares": _make_flag_block(shares.CATEGORY_FLAGS),
    "amount_mean_encoding": _make_two_period_block(
        tally=partial(encodings.level_tally, encodings.MEAN_ENCODING_SPEC),
        model_columns=_get_summary_columns(encodings.MEAN_ENCODING_SPEC),
    ),
    "installment_exceptions": _make_flag_block(shares.INSTALLMENT_FLAGS),
    "frequency_rank_encoding": _make_two_period_block(
        tally=partial(encodings.level_tally, encodings.RANK_ENCODING_SPEC),
        model_columns=_get_summary_columns(encodings.RANK_ENCODING_SPEC),
    ),
    "unknown_id_stats": _make_flag_block(shares.UNKNOWN_ID_FLAGS),
    "cumulative_approval_rate": _make_single_part_block(
        BlockPart(HIST, "hist_", monthly.cumulative_approval_rate)
    ),
    "repurchase_stats": _make_single_part_block(
        BlockPart(HIST, "", monthly.repurchase_stats)
    ),
    "hist_trailing_stats": _make_single_part_block(
        BlockPart(HIST, "hist_", trailing.hist_trailing_stats)
    ),
    "new_trailing_stats": _make_single_part_block(
        BlockPart(NEW, "new_", trailing.new_trailing_stats)
    ),
    "trailing_ratios": _make_single_part_block(
        BlockPart(HIST, "", trailing.trailing_ratios)
    ),
    "amount_by_lag": _make_lag_block(
        layouts.amount_by_lag,
        [f"sum_purchase_amount_{format_level_name(lag)}" for lag in MONTH_LAGS[HIST]],
    ),
    "installments_by_lag": _make_lag_block(layouts.installments_by_lag),
    "amount_by_installments": _make_block(
        [
            _make_installments_part(
                HIST,
                ["sum"],
                [f"sum_purchase_amount_inst_{n}" for n in INSTALLMENT_COUNTS],
            ),
            _make_installments_part(NEW, ["min", "max", "mean"]),
        ],
        stacked=False,
    ),
    "activity_by_age": _make_single_part_block(
        BlockPart(
            HIST,
            "hist_",
            layouts.activity_by_age,
            [f"agg_flag_{n}" for n in layouts.AGE_BUCKETS],
        )
    ),
    "purchases_by_lag": _make_lag_block(layouts.purchases_by_lag),
    "spend_trend": _make_two_period_block(build=monthly.spend_trend, logarithmic=True),
    "merchant_scores": _make_single_part_block(
        BlockPart(
            HIST,
            "",
            merchants.merchant_scores,
            output_names(merchants.SCORES_SPEC),
            merchant_spec=merchants.SCORES_SPEC,
        )
    ),
    "merchant_attributes": _make_block(
        BlockPart(
            period,
            f"{period}_merchants_",
            partial(merchants.merchant_attributes, missing_as_zero=period == NEW),
            merchant_spec=merchants.ATTRIBUTES_SPEC,
        )
        for period in PERIODS
    ),
    "merchant_activity": _make_single_part_block(
        BlockPart(
            HIST,
            "merchants_",
            merchants.merchant_activity,
            merchant_spec=merchants.ACTIVITY_SPEC,
        )
    ),
}

TRAINING_BLOCKS = tuple(
    name
    for name, block in BLOCKS.items()
    if any(p.model_columns for p in block.parts.values())
)
