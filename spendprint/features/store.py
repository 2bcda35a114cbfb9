"""The feature store: cleaned tables and feature blocks, built once and loaded by name."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, PERIODS, TARGET_COL
from spendprint.features.building import PartBuilder
from spendprint.features.catalog import BLOCKS, BlockPart
from spendprint.features.cleaning import clean_merchants, clean_purchases
from spendprint.features.copies import split_card_groups, write_bucketed_purchases
from spendprint.features.scales import ScaleStore
from spendprint.features.shared import SharedPurchases, group_by_card
from spendprint.functions.dates import midnight
from spendprint.operators.joins import bloom_prefilter, union_tables, union_with_source
from spendprint.operators.skew import Groups
from spendprint.session import (
    parallel_map,
    run_once,
    create_small_dataframe,
    tasks_for_passes,
    tune_for_wide_aggregates,
)
from spendprint.sources.buckets import BucketSpec
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import FEATURE_TABLES
from spendprint.sources.store import Store, Version

# Metadata key that records the source signature of each part of a block built by this store.
PART_SOURCES = "part_sources"

# On-disk size of the purchase data per bucket. It is about ten times larger in a task's memory.
_MIN_BUCKET_BYTES = 1 << 20
_MAX_BUCKET_BYTES = 16 << 20


class FeatureStore:
    """Manages the ``cleaned``, ``scales`` and ``blocks`` output sections for a set of inputs.

    If ``before`` is set, only purchases before that date are used. Results stored for different
    inputs or a different cutoff date are treated as missing. If ``frozen`` is set, features use
    the scales saved there by `save_scales` instead of fitting new ones. Cards are then independent
    of each other, so ``unlabelled`` can restrict blocks to the cards without a target.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: Store,
        before: date | None = None,
        frozen: Store | None = None,
        unlabelled: bool = False,
    ) -> None:
        if unlabelled and not frozen:
            raise ValueError("features of just the unlabelled cards need frozen scales")
        self.spark = output.spark
        self.inputs = inputs
        self._output = output
        self._before = before
        self._frozen = frozen
        self._unlabelled = unlabelled
        self._signature = cache(inputs.signature)
        self._buckets = run_once(self._choose_buckets)
        self.blocks = self.section(
            "blocks", "hist_transactions", "new_transactions", "merchants"
        )

    def section(self, name: str, *tables: str) -> Store:
        """Return an output section for results that depend only on the given input tables."""
        return self._output.made_from(self._sources(tables)).section(name)

    def scales(self, table: str) -> ScaleStore:
        """Return the store for the scales that features fit on an entire input table."""
        if self._frozen:
            return ScaleStore(self._frozen.section(table), frozen=True)
        return ScaleStore(self.section("scales", table).section(table))

    def save_scales(self, target: Store) -> None:
        """Snapshot the scales fitted so far to ``target`` so later builds cannot change them."""
        parallel_map(
            self.spark,
            lambda t: self.scales(t).copy_to(target.section(t)),
            FEATURE_TABLES,
        )

    def build(self, names: Iterable[str] = tuple(BLOCKS)) -> list[str]:
        """Build any of the named blocks that are missing and return their names.

        A stale block reuses the files of any part whose own inputs have not changed.
        """
        missing = self.missing(names)
        previous_versions = {
            name: next(self.blocks.history(name), None) for name in missing
        }
        self._write_blocks(previous_versions, from_copies=True)
        return missing

    def rebuild(self, names: Iterable[str]) -> None:
        """Rebuild the named blocks directly from the raw tables, leaving other blocks unchanged."""
        self._write_blocks(
            dict.fromkeys(_validate_block_names(names)), from_copies=False
        )

    def missing(self, names: Iterable[str]) -> list[str]:
        """Return the names of the given blocks that are absent, incomplete or stale."""
        return [
            name for name in _validate_block_names(names) if not self.blocks.has(name)
        ]

    def builder(
        self,
        parts: Sequence[BlockPart],
        unused: Collection[str] = (),
        from_copies: bool = False,
    ) -> Callable[[BlockPart], DataFrame]:
        """Return a function that builds any of ``parts``, sharing intermediate results among them.

        By default, each job cleans the raw tables on the fly. With ``from_copies``, they are
        cleaned once and materialized.
        """

        def create_period_builders(period: str) -> list[PartBuilder]:
            card_groups, subsets = self._purchases(period, from_copies)
            shared = SharedPurchases(card_groups, self.scales(f"{period}_transactions"))
            period_parts = [part for part in parts if part.period == period]
            return [
                PartBuilder(period_parts, shared.among(subset), get_merchants, unused)
                for subset in subsets
            ]

        def build_part(part: BlockPart) -> DataFrame:
            dfs = parallel_map(
                self.spark, lambda builder: builder.build(part), builders[part.period]()
            )
            # Spark unions identically bucketed DataFrames without a shuffle.
            return (
                union_tables(map(self._buckets().deal, dfs)) if len(dfs) > 1 else dfs[0]
            )

        get_merchants = run_once(partial(self._merchants, from_copies))
        builders = {
            part.period: run_once(partial(create_period_builders, part.period))
            for part in parts
        }
        return build_part

    def load(self, name: str) -> DataFrame:
        """Load a block, combining all of its parts into one DataFrame."""
        version = self.blocks.current(name)
        block = BLOCKS[name]
        return block.as_one_table({part: version.read(part) for part in block.parts})

    def summary(self, names: Iterable[str] = tuple(BLOCKS)) -> DataFrame:
        """Return the ``row_count`` and ``card_count`` of each ``block``."""
        names = _validate_block_names(names)
        card_id_dfs = parallel_map(
            self.spark, lambda name: self.load(name).select(CARD_ID_COL), names
        )
        counts_df = (
            union_with_source(dict(zip(names, card_id_dfs, strict=True)), "block")
            .groupBy("block")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(CARD_ID_COL).alias("card_count"),
            )
        )
        block_names_df = create_small_dataframe(self.spark, zip(names), "block string")
        return block_names_df.join(counts_df, "block", "left").fillna(0)

    def _write_blocks(
        self, previous_versions: dict[str, Version | None], from_copies: bool
    ) -> None:
        """Overwrite the named blocks, reusing up-to-date parts from their previous versions."""

        def is_up_to_date(name: str, label: str) -> bool:
            signatures = (
                previous_versions[name].notes.get(PART_SOURCES, {})
                if previous_versions[name]
                else {}
            )
            return signatures.get(label) == self._sources(
                BLOCKS[name].parts[label].tables
            )

        def write_block(name: str) -> None:
            def write_part(label: str) -> None:
                if is_up_to_date(name, label):
                    version.adopt(previous_versions[name], label)
                elif from_copies:
                    version.write_in_buckets(
                        build_part(parts[label]), self._buckets(), label
                    )
                else:
                    version.write(build_part(parts[label]), label)

            parts = BLOCKS[name].parts
            with self.blocks.replacing(name) as version:
                parallel_map(self.spark, write_part, parts)
                version.notes[PART_SOURCES] = {
                    label: self._sources(parts[label].tables) for label in parts
                }

        all_parts = (
            (name, *item)
            for name in previous_versions
            for item in BLOCKS[name].parts.items()
        )
        parts_to_build = [
            part for name, label, part in all_parts if not is_up_to_date(name, label)
        ]
        if from_copies:
            self.inputs.check(
                *{table for part in parts_to_build for table in part.tables}
            )
        build_part = self.builder(parts_to_build, from_copies=from_copies)
        with tune_for_wide_aggregates(self.spark):
            parallel_map(self.spark, write_block, previous_versions)

    def _purchases(self, period: str, from_copy: bool) -> tuple[Groups, list[Groups]]:
        """Return a period's cleaned purchases grouped by card, both in full and as subsets.

        With ``from_copy``, the subsets come from `split_card_groups`; otherwise there is only one.
        """
        purchases_df = clean_purchases(self.inputs.purchases(period), period)
        if self._before:
            purchases_df = purchases_df.filter(
                F.col("purchase_date") < midnight(self._before)
            )
        if self._unlabelled:
            purchases_df = bloom_prefilter(
                purchases_df,
                self.inputs.read("cards").filter(F.isnull(TARGET_COL)),
                CARD_ID_COL,
            )
        card_groups = group_by_card(purchases_df)
        if not from_copy:
            return card_groups, [card_groups]
        table = f"{period}_transactions"
        cleaned_version = self._copy(
            table,
            lambda version: write_bucketed_purchases(
                version, card_groups, self._buckets()
            ),
        )
        stored_groups = Groups(cleaned_version.read(), [CARD_ID_COL], card_groups)
        return stored_groups, split_card_groups(cleaned_version, stored_groups)

    def _merchants(self, from_copy: bool) -> DataFrame:
        df = clean_merchants(self.inputs.read("merchants"))
        return (
            self._copy("merchants", lambda version: version.write(df)).read()
            if from_copy
            else df
        )

    def _copy(self, table: str, fill: Callable[[Version], object]) -> Version:
        cleaned_store = self.section("cleaned", table)
        if not cleaned_store.has(table):
            with cleaned_store.replacing(table) as version:
                fill(version)
        return cleaned_store.current(table)

    def _choose_buckets(self) -> BucketSpec:
        """Choose one bucket spec for both periods so all blocks can be joined without a shuffle."""
        input_bytes = self.inputs.size(
            *(f"{period}_transactions" for period in PERIODS)
        )
        num_buckets = tasks_for_passes(
            self.spark, input_bytes, _MIN_BUCKET_BYTES, _MAX_BUCKET_BYTES
        )
        return BucketSpec(CARD_ID_COL, num_buckets)

    def _sources(self, tables: Iterable[str]) -> str:
        scales_root = self._frozen and self._frozen.root
        cards_signature = [self._signature("cards")] if self._unlabelled else []
        return repr(
            [*map(self._signature, tables), self._before, scales_root, *cards_signature]
        )


def _validate_block_names(names: Iterable[str]) -> list[str]:
    names = list(dict.fromkeys(names))
    unknown = [name for name in names if name not in BLOCKS]
    if unknown:
        raise ValueError(
            f"unknown blocks: {', '.join(unknown)}; choose from {', '.join(BLOCKS)}"
        )
    return names
