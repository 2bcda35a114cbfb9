"""One period's cleaned purchases, with global statistics shared by several feature blocks."""

from collections.abc import Callable, Collection, Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, MERCHANT_ID_COL
from spendprint.features.cleaning import PAYMENT_TYPE_COL, REGION_COL
from spendprint.features.scales import ScaleStore
from spendprint.functions.amounts import to_money
from spendprint.operators.aggregate import extent, span_of
from spendprint.operators.encode import ranked_levels
from spendprint.operators.levels import attach_stored_levels
from spendprint.operators.skew import Groups, by_key
from spendprint.session import run_once

_CATEGORICAL_COLS = (
    REGION_COL,
    PAYMENT_TYPE_COL,
    "city_id",
    "state_id",
    "subsector_id",
    "merchant_category_id",
    MERCHANT_ID_COL,
)
_ALL_LEVELS = "levels"
# Integer codes that profiles take distinct counts of: profile column name -> SQL expression.
_CODES = {
    "subsector_id": "subsector_id",
    "merchant_category_id": "merchant_category_id",
    "category_2": REGION_COL,
    "year": "year(purchase_date)",
}


def group_by_card(purchases: DataFrame) -> Groups:
    """Group purchases by card. One scan finds skewed keys, the minimum amount and code ranges."""
    return Groups(
        purchases,
        [CARD_ID_COL],
        totals=["min(purchase_amount)", *map(extent, _CODES.values())],
    )


class SharedPurchases:
    """The result of `group_by_card`, with global statistics computed lazily and cached."""

    def __init__(self, cards: Groups, scales: ScaleStore) -> None:
        self.cards = cards
        self.floor = run_once(
            lambda: scales.value("floor", lambda: cards.totals and cards.totals[0])
        )
        self._scales, self._all_rows = scales, cards.rows
        self._levels: dict[Sequence[str], Callable[[], DataFrame]] = {}

    def among(self, cards: Groups) -> "SharedPurchases":
        """Return a copy restricted to ``cards`` that shares the full dataset's statistics."""
        subset = copy(self)
        subset.cards = cards
        return subset

    def spans(self) -> dict[str, int | None]:
        """Return the size of the integer range of each code used in distinct counts."""
        totals = self.cards.totals
        return (
            dict(zip(_CODES, map(span_of, totals[1:]), strict=True)) if totals else {}
        )

    def with_levels(
        self, columns: Collection[str], all_required_cols: Collection[str] = ()
    ) -> Groups:
        """Add each categorical level's ``{column}_mean`` amount and ``{column}_rank`` to purchases.

        ``all_required_cols`` may list every column that will be requested, to skip fitting others.
        """
        if not columns:
            return self.cards
        fitted_cols = _CATEGORICAL_COLS
        if all_required_cols and not self._scales.store.has(_ALL_LEVELS):
            fitted_cols = tuple(
                column for column in _CATEGORICAL_COLS if column in all_required_cols
            )
        levels = self._levels.setdefault(
            fitted_cols, run_once(partial(self._stored_levels, fitted_cols))
        )()
        # Category codes are far cheaper to shuffle than their encoded values or partial sums.
        partition_by_card = partial(by_key, key=CARD_ID_COL, like=self.cards)
        value_cols = ["mean", "rank"]
        encoded_df = attach_stored_levels(
            self.cards.rows, levels, fitted_cols, value_cols, columns, partition_by_card
        )
        return Groups(encoded_df, [CARD_ID_COL], self.cards)

    def _stored_levels(self, columns: Sequence[str]) -> DataFrame:
        name = (
            _ALL_LEVELS
            if columns == _CATEGORICAL_COLS
            else f"levels_of_{'_'.join(columns)}"
        )
        purchases = self._all_rows.withColumn("money", to_money())
        mean_amount = F.avg("money").alias("mean")
        return self._scales.table(
            name, partial(ranked_levels, purchases, columns, "rank", mean_amount)
        )
