"""Build multiple block parts from one period's purchases in as few scans as possible."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spendprint.domain import CARD_ID_COL
from spendprint.features.catalog import AggregationFactory, BlockPart
from spendprint.features.merchants import build_merchant_visits
from spendprint.features.shared import SharedPurchases
from spendprint.operators.columns import add_prefix, select_features
from spendprint.operators.tally import Tally, batch_tallies, compute_tallies
from spendprint.session import run_once


class PartBuilder:
    """Builds one period's ``parts`` on demand, excluding the features in ``unused_features``.

    Declaring all parts up front lets them share aggregation passes and a single merchant lookup.
    Shared work runs lazily on first use, so parts still succeed or fail individually.
    """

    def __init__(
        self,
        parts: Sequence[BlockPart],
        purchases: SharedPurchases,
        merchants: Callable[[], DataFrame],
        unused_features: Collection[str] = (),
    ) -> None:
        self._parts = parts
        self._purchases = purchases
        self._unused = unused_features
        specs = [part.merchant_spec for part in parts if part.merchant_spec]
        self._visits = run_once(
            lambda: build_merchant_visits(purchases.cards, merchants(), specs)
        )
        self._passes = run_once(self._plan_passes)

    def build(self, part: BlockPart) -> DataFrame:
        """Build one part and prefix its feature columns."""
        if part.tally:
            get_results, index = self._passes()[part.tally]
            part_df = part.build(get_results()[index])
        elif part.merchant_spec:
            part_df = part.build(self._visits())
        elif part.logarithmic:
            part_df = part.build(self._purchases.cards.rows, self._purchases.floor())
        else:
            part_df = part.build(self._purchases.cards.rows)
        return select_features(
            add_prefix(part_df, part.prefix, [CARD_ID_COL]),
            [CARD_ID_COL],
            exclude=self._unused,
        )

    def _plan_passes(
        self,
    ) -> dict[AggregationFactory, tuple[Callable[[], list[DataFrame]], int]]:
        """Map each aggregation factory to its lazy pass and its index in that pass's results."""
        consumers: dict[AggregationFactory, list[BlockPart]] = {}
        for part in filter(lambda p: p.tally, self._parts):
            consumers.setdefault(part.tally, []).append(part)
        factory_by_agg = {
            factory(self._purchases, self._columns(consumers[factory])): factory
            for factory in consumers
        }

        # Full blocks may be built in any combination, so they share level stats for all columns.
        used_cols = (
            {column for agg in factory_by_agg for column in agg.needs}
            if self._unused
            else ()
        )
        plan = {}
        for batch in batch_tallies(list(factory_by_agg)):
            num_consumers = sum(len(consumers[factory_by_agg[agg]]) for agg in batch)
            get_results = run_once(
                partial(self._run_pass, batch, num_consumers, used_cols)
            )
            plan |= {
                factory_by_agg[agg]: (get_results, index)
                for index, agg in enumerate(batch)
            }
        return plan

    def _columns(self, parts: Sequence[BlockPart]) -> set[str]:
        prefix_name_pairs = (
            (part.prefix, name) for part in parts for name in part.model_columns
        )
        return {
            name
            for prefix, name in prefix_name_pairs
            if prefix + name not in self._unused
        }

    def _run_pass(
        self,
        aggregations: Sequence[Tally],
        num_consumers: int,
        used_cols: Collection[str],
    ) -> list[DataFrame]:
        required_cols = {column for agg in aggregations for column in agg.needs}
        cards = self._purchases.with_levels(required_cols, used_cols)
        # Batched aggregation keeps a card's subgroups in one row, which preserves bucketing.
        if len(aggregations) > 1 or (aggregations[0].by and cards.buckets):
            return compute_tallies(cards, aggregations)
        result = aggregations[0].of(cards)
        return [cards.materialize(result) if num_consumers > 1 else result]
