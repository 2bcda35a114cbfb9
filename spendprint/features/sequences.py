"""Sequence features over each card's ordered purchases, and a template for similar functions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, ROW_NUMBER_COL
from spendprint.operators.grouped import Rows, Summary, apply_per_group

# Besides the results, a summary holds the boundary state needed to merge adjacent chunks.
_SUMMARY_SCHEMA = """
    purchases bigint, longest_decline_run bigint, longest_gap_micros bigint,
    leading_declines bigint, trailing_declines bigint, first_micros bigint, last_micros bigint
"""


def compute_sequence_features(purchases: DataFrame) -> DataFrame:
    """Compute each card's purchase count, longest run of declines and longest gap in seconds."""
    is_declined = F.col("authorized_flag").eqNullSafe(0).alias("declined")
    summaries = apply_per_group(
        purchases.select(CARD_ID_COL, "purchase_date", ROW_NUMBER_COL, is_declined),
        keys=[CARD_ID_COL],
        order=["purchase_date", ROW_NUMBER_COL],
        function=summarise_rhythm,
        schema=_SUMMARY_SCHEMA,
        merge=merge_rhythms,
    )
    return summaries.selectExpr(
        CARD_ID_COL,
        "purchases",
        "longest_decline_run",
        "if(purchases > 1, longest_gap_micros DIV 1000000, NULL) AS longest_gap_seconds",
    )


def summarise_rhythm(rows: Rows) -> Summary:
    """Summarise the decline runs and time gaps in a chunk of consecutive purchases."""
    timestamps = (
        rows["purchase_date"].astype("datetime64[us]", copy=False).view(np.int64)
    )
    run_boundaries = np.flatnonzero(~rows["declined"])
    run_lengths = np.diff(np.concatenate(([-1], run_boundaries, [len(timestamps)]))) - 1
    return {
        "purchases": len(timestamps),
        "longest_decline_run": run_lengths.max(),
        "longest_gap_micros": np.diff(timestamps).max(initial=0),
        "leading_declines": run_lengths[0],
        "trailing_declines": run_lengths[-1],
        "first_micros": timestamps[0],
        "last_micros": timestamps[-1],
    }


def merge_rhythms(earlier: Summary, later: Summary) -> Summary:
    """Merge the summaries of two adjacent chunks of purchases."""
    boundary_run = earlier["trailing_declines"] + later["leading_declines"]
    boundary_gap = later["first_micros"] - earlier["last_micros"]

    def merge_max(field: str, boundary_value: int) -> int:
        return max(earlier[field], boundary_value, later[field])

    def merge_edge_run(summary: Summary, field: str) -> int:
        return (
            boundary_run if summary[field] == summary["purchases"] else summary[field]
        )

    return {
        "purchases": earlier["purchases"] + later["purchases"],
        "longest_decline_run": merge_max("longest_decline_run", boundary_run),
        "longest_gap_micros": merge_max("longest_gap_micros", boundary_gap),
        "leading_declines": merge_edge_run(earlier, "leading_declines"),
        "trailing_declines": merge_edge_run(later, "trailing_declines"),
        "first_micros": earlier["first_micros"],
        "last_micros": later["last_micros"],
    }
