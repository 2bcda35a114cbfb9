"""Cross-validation folds determined by the keys and a seed, independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, FOLD_COL, TARGET_COL
from spendprint.functions.codes import outlier_flag
from spendprint.operators.ordering import with_position


def with_folds(
    df: DataFrame,
    num_folds: int,
    seed: int,
    strata: Sequence[str] = (),
    key: str = CARD_ID_COL,
) -> DataFrame:
    """Add a ``fold`` column with values from 1 to ``num_folds``.

    Rows are ordered by a seeded hash within each stratum and assigned round-robin, so fold sizes
    differ by at most one, both overall and within every stratum.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    indexed_df = with_position(hashed_df, [*strata, "_draw", key], "_turn")
    fold = (F.col("_turn") % num_folds + 1).cast("int")
    return indexed_df.withColumn(FOLD_COL, fold).drop("_draw", "_turn")


def assign_card_folds(
    cards_df: DataFrame, num_folds: int, seed: int, stratified: bool = False
) -> DataFrame:
    """Return ``card_id``, ``outliers`` and ``fold`` for the labelled cards.

    ``stratified`` distributes the outliers evenly across folds.
    """
    labelled_df = cards_df.dropna(subset=[TARGET_COL]).select(
        CARD_ID_COL, outlier_flag().alias("outliers")
    )
    return with_folds(labelled_df, num_folds, seed, ["outliers"] if stratified else [])


def hashed_fold(
    num_folds: int, seed: int, key: str = CARD_ID_COL, label: str = TARGET_COL
) -> Column:
    """Derive a fold from the MD5 of ``{seed}:{key}``; null for unlabelled rows.

    Fold sizes are only approximately equal, but the assignment needs no shuffle, is reproducible
    in other tools, and stays stable when new cards are added.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(F.isnotnull(label), hash_value % num_folds + 1).cast("int")
