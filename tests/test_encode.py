import math
from pathlib import Path

import pytest

from spendprint.operators import encode
from spendprint.operators.sparse import sparse_rows, write_sparse_rows
from spendprint.session import create_small_dataframe
from tests.support import rows


def test_one_hot_infers_levels_and_drops_first_binary_level(spark):
    df = create_small_dataframe(
        spark, [("N", 1), ("Y", 2), (None, 3)], "flag string, n int"
    )
    encoded_df = encode.one_hot(
        df, {"flag": None}, drop_first_binary=True, null_level=True
    )
    assert encoded_df.columns == ["flag", "n", "flag_y", "flag_null"]
    assert rows(encoded_df.drop("flag")) == [(1, 0, 0), (2, 1, 0), (3, 0, 1)]


def test_one_hot_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="x_a"):
        encode.one_hot(
            create_small_dataframe(spark, [("a",), ("A",)], "x string"), {"x": None}
        )


def test_label_encoding_follows_sort_order_of_column_type(strained):
    df = create_small_dataframe(
        strained, [("b", 10), ("B", 9), ("", 10), (None, -1)], "t string, n int"
    )
    encoded_df = encode.label_encode(df, ["t", "n"]).select("t", "t_code", "n_code")
    assert rows(encoded_df) == [("", 0, 2), ("B", 1, 1), ("b", 2, 2), (None, None, 0)]


def test_frequency_rank_averages_ties(spark):
    df = create_small_dataframe(spark, zip("aaaaabbbcccd"), "x string")
    ranks_df = encode.frequency_rank(df, ["x"]).distinct()
    assert rows(ranks_df) == [("a", 1), ("b", 2.5), ("c", 2.5), ("d", 4)]


def test_target_encoding_uses_only_out_of_fold_labels(spark):
    def encode_with_label(first_label):
        cards = [
            (0, 1, 1, first_label),
            (1, 1, 1, 0),
            (2, 1, 2, 1),
            (3, 1, None, None),
            (4, 2, 2, 1),
        ]
        df = create_small_dataframe(spark, cards, "id int, x int, fold int, y int")
        return rows(
            encode.target_encode(df, ["x"], "y", folds=2).select(
                "id", "x_y_mean", "x_y_sum"
            )
        )

    assert encode_with_label(1) == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 0.5, 1),
        (3, 2 / 3, 2),
        (4, None, 0),
    ]
    assert encode_with_label(0)[:2] == [(0, 1, 1), (1, 1, 1)]


def test_cooccurrence_grid_is_densified_only_along_last_column(spark):
    df = create_small_dataframe(
        spark, [(1, 1, 7), (1, 1, 7), (2, 2, 8)], "a int, b int, c int"
    )
    assert rows(encode.cooccurrence_grid(df, ["a", "b", "c"])) == [
        (1, 1, 7, 2, pytest.approx(math.log(3))),
        (1, 1, 8, 0, 0),
        (2, 2, 7, 0, 0),
        (2, 2, 8, 1, pytest.approx(math.log(2))),
    ]


def test_sparse_indices_are_assigned_in_order_of_first_appearance(spark):
    df = create_small_dataframe(
        spark,
        [(20, 0.2, "y", "u", None), (10, 1.9, "x", "u", 0.5)],
        "n int, y double, a string, b string, size double",
    )
    assert rows(sparse_rows(df, "y", ["a", "b"], "n")) == [
        (10, 1, "1 0:1:1 1:2:1"),
        (20, 0, "0 0:3:1 1:2:1"),
    ]
    assert rows(sparse_rows(df, "y", ["a"], "n", numeric=["size"])) == [
        (10, 1, "1 0:0:0.5 1:2:1"),
        (20, 0, "0 1:3:1"),
    ]


def test_sparse_files_are_in_row_order(strained, tmp_path):
    df = strained.range(0, 200, 1, 3).selectExpr("id * 37 % 200 AS n", "'x' AS a")
    write_sparse_rows(sparse_rows(df, "n", ["a"], "n"), "n", str(tmp_path / "out"))
    files = sorted(Path(tmp_path / "out").glob("part-*"))
    assert len(files) > 1
    assert "".join(f.read_text() for f in files) == "".join(
        f"{n} 0:1:1\n" for n in range(200)
    )
