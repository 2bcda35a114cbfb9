"""Wide feature matrices for model training, with one row per card."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from spendprint.domain import (
    CARD_ID_COL,
    CARD_CATEGORICAL_COLS,
    FOLD_COL,
    PERIODS,
    TARGET_COL,
)
from spendprint.features import cards as card_features
from spendprint.features import compact, cross_period, profiles
from spendprint.features.catalog import BLOCKS, BlockPart
from spendprint.features.cleaning import clean_purchases
from spendprint.features.learned import LEARNED_BLOCKS
from spendprint.features.store import PART_SOURCES, FeatureStore
from spendprint.functions.naming import quoted
from spendprint.functions.rowwise import null_count
from spendprint.models.pca import principal_axes, with_projections
from spendprint.operators.aggregate import output_names
from spendprint.operators.columns import (
    column_names,
    select_features,
    timestamps_to_seconds,
)
from spendprint.operators.joins import join_blocks, require_unique_key
from spendprint.operators.narrowing import widen_integers
from spendprint.session import parallel_map, run_in_parallel, tune_for_wide_aggregates
from spendprint.sources.inputs import Inputs
from spendprint.sources.store import Store, Version

# Identifier and label columns. These must never be used as model inputs.
NON_FEATURE_COLS = (CARD_ID_COL, "first_active_month", TARGET_COL, "outliers")

NULL_COUNT_COL = "nans"

_PCA_COMPONENT_COL = "pca_feature_0"


def get_feature_names() -> list[str]:
    """Return all feature names of the training matrix, in column order."""
    return [
        *CARD_CATEGORICAL_COLS,
        "elapsed_time",
        *card_features.OUTLIER_ENCODINGS,
        *(
            name
            for block in BLOCKS.values()
            for part in block.parts.values()
            for name in part.features
        ),
        *cross_period.activation_gaps(),
        *cross_period.period_total_exprs(),
        _PCA_COMPONENT_COL,
        NULL_COUNT_COL,
    ]


def build_training_matrix(
    store: FeatureStore, features: Sequence[str] | None = None
) -> DataFrame:
    """Build one row per card with `NON_FEATURE_COLS` and the given ``features`` (default: all).

    Only the blocks that provide those features are joined. They are loaded from the store if
    present, and otherwise computed on the fly for just the required columns. A card that is
    missing from a block gets null in all of that block's columns.
    """
    all_features = get_feature_names()
    features = all_features if features is None else list(features)
    if unknown := set(features) - set(all_features):
        raise ValueError(f"unknown features: {', '.join(sorted(unknown))}")
    required_cols = set(all_features if NULL_COUNT_COL in features else features)

    derived_exprs = {
        **cross_period.activation_gaps(),
        **cross_period.period_total_exprs(),
    }
    derived_exprs = {
        name: expr for name, expr in derived_exprs.items() if name in required_cols
    }
    if derived_exprs:
        required_cols.update(
            *(
                output_names(cross_period.TOTALS_SPEC, f"{period}_")
                for period in PERIODS
            )
        )

    cards, (blocks, num_buckets) = run_in_parallel(
        store.spark,
        lambda: _load_card_features(store, required_cols),
        lambda: _load_block_parts(store, required_cols),
    )
    matrix = join_blocks(cards, blocks, CARD_ID_COL, buckets=num_buckets)
    matrix = timestamps_to_seconds(matrix.withColumns(derived_exprs))
    if NULL_COUNT_COL in required_cols:
        matrix = matrix.withColumn(
            NULL_COUNT_COL,
            null_count([name for name in all_features if name != NULL_COUNT_COL]),
        )
    return matrix.selectExpr(*map(quoted, [*NON_FEATURE_COLS, *features]))


def build_block_matrix(store: FeatureStore, block_names: Sequence[str]) -> DataFrame:
    """Join the named blocks to all prepared cards. See `join_feature_blocks`."""
    return join_feature_blocks(
        _load_card_features(store, {*card_features.OUTLIER_ENCODINGS}),
        store,
        block_names,
    )


def join_feature_blocks(
    cards: DataFrame, store: FeatureStore, block_names: Sequence[str]
) -> DataFrame:
    """Join all columns of the named blocks to ``cards``, converting timestamps to seconds.

    The order of ``block_names`` does not matter. Catalog and learned blocks are built if missing
    from the store. Any other block must already be in ``store.blocks``, with one row per card.
    """
    block_names, block_store = sorted(set(block_names)), Store(
        store.spark, store.blocks.root
    )
    if unknown := [
        name
        for name in block_names
        if name not in BLOCKS | LEARNED_BLOCKS and not block_store.has(name)
    ]:
        valid_names = ", ".join(BLOCKS | LEARNED_BLOCKS)
        raise ValueError(
            f"unknown blocks: {', '.join(unknown)}; choose from {valid_names}"
        )
    run_in_parallel(
        store.spark,
        partial(store.build, filter(BLOCKS.get, block_names)),
        *(
            partial(LEARNED_BLOCKS[name].build, store)
            for name in block_names
            if name in LEARNED_BLOCKS
        ),
    )
    versions = {name: block_store.current(name) for name in block_names}
    parts = _read_stored_parts(versions).values()
    return timestamps_to_seconds(
        join_blocks(cards, parts, CARD_ID_COL, buckets=_get_max_bucket_count(versions))
    )


def variance_model_matrix(inputs: Inputs) -> DataFrame:
    """Build tenure features, both variance profiles and their totals for every card in any input."""

    def build_period_profile(period: str) -> tuple[str, DataFrame]:
        purchases = clean_purchases(inputs.purchases(period), period)
        # card_id_size duplicates card_id_count.
        return period, profiles.build_variance_profile(purchases).drop("card_id_size")

    cards = inputs.read("cards")
    profiles_by_period = dict(parallel_map(inputs.spark, build_period_profile, PERIODS))
    variance_matrix = cross_period.build_variance_matrix(
        cards, profiles_by_period, with_profiles=True
    )
    return join_blocks(
        variance_matrix, [card_features.build_tenure_features(cards)], CARD_ID_COL
    )


def compact_model_matrix(store: FeatureStore) -> DataFrame:
    """Return the prepared cards with the compact profile, activation gaps and a null count."""
    inputs = store.inputs
    cards, profile = run_in_parallel(
        inputs.spark,
        lambda: _load_card_features(
            store, {*card_features.OUTLIER_ENCODINGS, _PCA_COMPONENT_COL}
        ),
        lambda: compact.build_compact_profile(
            {period: inputs.purchases(period) for period in PERIODS}
        ),
    )
    matrix = join_blocks(cards, [compact.pivot_segments(profile)], CARD_ID_COL)
    matrix = timestamps_to_seconds(matrix.withColumns(cross_period.activation_gaps()))
    return matrix.withColumn(NULL_COUNT_COL, null_count(get_numeric_features(matrix)))


def get_numeric_features(matrix: DataFrame) -> list[str]:
    """Return the names of the numeric columns that can be used as model inputs."""
    return column_names(matrix, exclude=(*NON_FEATURE_COLS, FOLD_COL), kind=NumericType)


def _load_card_features(store: FeatureStore, required_cols: set[str]) -> DataFrame:
    raw_cards = store.inputs.read("cards")
    scales = store.scales("cards")
    cards = raw_cards
    if _PCA_COMPONENT_COL in required_cols:
        fit_pca = partial(
            principal_axes, raw_cards.dropna(subset=[TARGET_COL]), CARD_CATEGORICAL_COLS
        )
        cards = with_projections(
            raw_cards, CARD_CATEGORICAL_COLS, scales.value("principal_axes", fit_pca)
        )
    if required_cols.intersection(card_features.OUTLIER_ENCODINGS):
        totals = scales.table(
            "outlier_totals", partial(card_features.outlier_totals, raw_cards)
        )
        return card_features.prepare_cards(cards, totals=totals)
    return card_features.add_age_and_outlier_flag(cards)


def _load_block_parts(
    store: FeatureStore, required_cols: set[str]
) -> tuple[list[DataFrame], int | None]:
    """Load or compute the block parts that provide ``required_cols``, pruning unused features.

    Also returns their maximum bucket count, or None if any block is missing from the store.
    """
    parts: dict[tuple[str, str], BlockPart] = {
        (name, label): part
        for name, block in BLOCKS.items()
        for label, part in block.parts.items()
        if required_cols.intersection(part.features)
    }
    missing_blocks = store.missing(name for name, _ in parts)
    versions = {
        name: store.blocks.current(name)
        for name, _ in parts
        if name not in missing_blocks
    }
    stored_parts = _read_stored_parts(versions)
    unused_cols = set(get_feature_names()) - required_cols
    build_part = store.builder(
        [parts[part_key] for part_key in parts if part_key not in stored_parts],
        unused_cols,
    )

    def load_part(part_key: tuple[str, str]) -> DataFrame:
        if part_key in stored_parts:
            return select_features(
                stored_parts[part_key],
                [CARD_ID_COL],
                exclude=unused_cols & {*parts[part_key].features},
            )
        return build_part(parts[part_key])

    with tune_for_wide_aggregates(store.spark):
        return parallel_map(store.spark, load_part, parts), (
            None if missing_blocks else _get_max_bucket_count(versions)
        )


def _get_max_bucket_count(versions: Mapping[str, Version]) -> int | None:
    """Return the largest bucket count of any stored part. Spark shuffles the others to match."""
    bucket_specs = (
        version.buckets(label)
        for version in versions.values()
        for label in version.schemas
    )
    return max((spec.count for spec in bucket_specs if spec), default=None)


def _read_stored_parts(
    versions: Mapping[str, Version],
) -> dict[tuple[str, str], DataFrame]:
    """Read the parts of stored blocks, restoring downcast integers to their original types."""
    parts = {
        (name, label): widen_integers(version.read_in_buckets(label))
        for name, version in versions.items()
        for label in sorted(version.schemas)
    }
    # Parts built by the store are already grouped by card, so skip the uniqueness check's shuffle.
    external_part_keys = [
        (name, label)
        for name, label in parts
        if PART_SOURCES not in versions[name].notes
    ]
    if external_part_keys:
        require_unique_key(
            {"/".join(part_key): parts[part_key] for part_key in external_part_keys},
            CARD_ID_COL,
        )
    return parts
