"""Bucketed storage for a period's cleaned purchases, so feature blocks do not reshuffle them.

Regular cards are bucketed, so a single task can read all of a card's purchases and compute its
features. Skewed cards would produce oversized buckets, so they are stored apart, across many files.
"""

from dataclasses import asdict
from functools import partial

from spendprint.domain import CARD_ID_COL, ROW_NUMBER_COL
from spendprint.operators.skew import Groups, in_key_order
from spendprint.session import run_in_parallel
from spendprint.sources.buckets import BucketSpec
from spendprint.sources.scratch import parquet_writer
from spendprint.sources.store import ROWS, Version


def write_bucketed_purchases(
    version: Version, cards: Groups, bucket_spec: BucketSpec
) -> None:
    """Write purchases bucketed by card. `Version.read` returns all of them as one table."""
    regular_df, skewed_df = cards.apart()
    skewed_df = in_key_order(skewed_df, CARD_ID_COL, ROW_NUMBER_COL, cards)
    writes = [
        partial(
            bucket_spec.write, regular_df, _get_partition_path(version, crowded=False)
        )
    ]
    if cards.crowded:
        writes.append(
            partial(
                parquet_writer(skewed_df).parquet,
                _get_partition_path(version, crowded=True),
            )
        )
    run_in_parallel(version.spark, *writes)
    version.schemas[ROWS] = skewed_df.schema.jsonValue()
    version.notes.update(buckets=asdict(bucket_spec), crowded=bool(cards.crowded))


def split_card_groups(version: Version, cards: Groups) -> list[Groups]:
    """Split ``cards``, all purchases in ``version``, into groups with disjoint card ids."""
    if "buckets" not in version.notes:
        return [cards]
    bucket_spec = BucketSpec(**version.notes["buckets"])
    schema = version.schema()
    regular_df = bucket_spec.read(
        version.spark, _get_partition_path(version, crowded=False), schema
    )
    groups = [Groups(regular_df, [CARD_ID_COL], cards, buckets=bucket_spec)]
    if version.notes["crowded"]:
        skewed_df = version.spark.read.schema(schema).parquet(
            _get_partition_path(version, crowded=True)
        )
        groups.append(Groups(skewed_df, [CARD_ID_COL], cards))
    return groups


def _get_partition_path(version: Version, crowded: bool) -> str:
    return f"{version.path()}/crowded={str(crowded).lower()}"
