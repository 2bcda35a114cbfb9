from itertools import product

import numpy as np

from spendprint.features.sequences import merge_rhythms, summarise_rhythm
from spendprint.operators.grouped import apply_per_group
from spendprint.session import scoped_settings
from tests.support import rows


def make_events(session):
    return (
        session.range(0, 300, 1, 3)
        .selectExpr("id * 7 % 300 AS n")
        .selectExpr("if(n < 250, 0, nullif(n, 299)) AS k", "n")
    )


def test_apply_per_group_streams_entire_group_in_ordered_batches(strained):
    def collect_batches(batches):
        batch_values = [batch["n"].tolist() for batch in batches]
        return {"seen": sum(batch_values, []), "held": max(map(len, batch_values))}

    with scoped_settings(strained, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = rows(
            apply_per_group(
                make_events(strained),
                ["k"],
                ["n"],
                collect_batches,
                "seen array<bigint>, held int",
            )
        )
    assert actual == [(0, list(range(250)), 7), *((n, [n], 1) for n in range(250, 299))]


def test_apply_per_group_splits_skewed_group_when_given_merge_function(strained):
    result_df = apply_per_group(
        make_events(strained),
        ["k"],
        ["n"],
        function=lambda group: {"seen": group["n"].tolist(), "pieces": 1},
        schema="seen array<bigint>, pieces int",
        merge=lambda a, b: {name: a[name] + b[name] for name in ("seen", "pieces")},
    )
    (_, values, chunk_count), *other_groups = rows(result_df)
    assert values == list(range(250)) and chunk_count > 1
    assert len(other_groups) == 49


def test_merged_summaries_match_full_summary_at_every_split_point():
    timestamps = np.array([0, 5, 5, 90, 100], "datetime64[s]")

    def summarise_slice(declined, row_slice):
        return summarise_rhythm(
            {
                "purchase_date": timestamps[row_slice],
                "declined": np.array(declined)[row_slice],
            }
        )

    for declined, split in product(
        product([False, True], repeat=len(timestamps)), range(1, len(timestamps))
    ):
        partials = summarise_slice(declined, slice(split)), summarise_slice(
            declined, slice(split, None)
        )
        assert merge_rhythms(*partials) == summarise_slice(declined, slice(None))
