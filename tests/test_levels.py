from pyspark.sql import functions as F

from spendprint.operators.levels import attach_levels, level_table
from tests.support import plan, rows


def test_level_table_size_estimate_uses_only_lookup_columns(strained):
    # Each level and its count take 32 bytes, so 20 levels just fit the session's broadcast limit.
    df = strained.range(100).selectExpr(*(f"id % 20 AS {name}" for name in "abcd"))
    levels = level_table(df, df.columns, F.count("*").alias("rows"))
    joined_df = attach_levels(df, levels, df.columns, ["rows"])
    assert "SortMergeJoin" not in plan(joined_df)
    assert rows(joined_df) == [(*row, 5, 5, 5, 5) for row in rows(df)]
