from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendprint.operators.columns import label_split_conditions
from spendprint.plans import ingestion, preparation
from spendprint.session import scoped_settings, create_small_dataframe
from spendprint.sources import csv_files
from spendprint.sources.csv_files import publish_csv, read_csv, read_exports, write_csv
from spendprint.sources.manifests import load_manifest, save_manifest
from spendprint.sources.schemas import CARDS, SchemaError, validate_schema
from spendprint.sources.scratch import materialize, materialized, get_shared_folder
from spendprint.sources.store import Store
from tests.support import assert_same_rows, plan, rows
from tests.tables import make_purchase, write_tables


def test_table_can_be_fully_overwritten_from_its_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(3))
    original_folder = store.current("numbers").folder
    store.write("numbers", store.read("numbers").filter("id > 1"))
    assert rows(store.read("numbers")) == [(2,)]
    assert store.superseded("numbers") == [original_folder]


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("old", spark.range(1))
    for name in ("old", "new"):
        with pytest.raises(InterruptedError), store.replacing(name) as version:
            version.write(spark.range(5))
            raise InterruptedError
    assert store.names() == ["old"]
    assert rows(store.read("old")) == [(0,)]
    with pytest.raises(FileNotFoundError):
        store.read("new")


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_store_rejects_invalid_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Store(spark, tmp_path).write(name, spark.range(1))


def test_write_split_allows_empty_split(spark, tmp_path):
    with Store(spark, tmp_path).replacing("cards") as version:
        splits = version.write_split(spark.range(2), label_split_conditions("id"))
    assert {name: rows(split_df) for name, split_df in splits.items()} == {
        "labelled": [(0,), (1,)],
        "unlabelled": [],
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    source_df = materialize(spark.range(3))
    with materialized(source_df) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert source_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_values(strained, tmp_path, compression):
    # Synthetic edge-case strings that CSV readers often parse incorrectly.
    edge_cases = [None, "", " ", " a ", '"', '""', "a,b", "a\nb", "a\r\nb", "a\r"]
    edge_cases += ["\\", '\\"', "#", "ç😀", "null"]
    timestamp = datetime(2017, 10, 15, 0, 30, 0, 123456)
    df = create_small_dataframe(
        strained,
        [(text, n, 0.1 + 0.2, timestamp, text) for n, text in enumerate(edge_cases)],
        "first string, n int, x double, time timestamp_ntz, last string",
    )
    folder = publish_csv(Store(strained, tmp_path), "export", df, compression)
    assert_same_rows(read_csv(strained, folder, df.schema), df)
    assert (
        rows(read_csv(strained, folder, df.schema, ["x"], limit=2))
        == [(0.1 + 0.2,)] * 2
    )


def test_csv_export_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        exported_df = ingestion.csv_export_reload(spark, small_dir, str(tmp_path))
    all_exports_df = spark.read.csv(
        list(map(str, tmp_path.rglob("*.csv.gz"))), header=True
    )
    assert all_exports_df.count() == exported_df.count()


def test_manifest_round_trip_preserves_order(spark, tmp_path):
    store = Store(spark, tmp_path)
    names = ["z", "a,b", " spaced ", "columns"]
    save_manifest(store, "main", names)
    assert load_manifest(store, "main") == names


def test_validate_schema_reports_all_mismatches(spark):
    actual_ddl = "card_id int, feature_1 tinyint, feature_2 bigint, feature_3 int, target double, x int"
    with pytest.raises(SchemaError) as exc_info:
        validate_schema(
            "cards", create_small_dataframe(spark, [], actual_ddl).schema, CARDS
        )
    assert str(exc_info.value) == (
        "cards: card_id is int, not string; first_active_month is missing; "
        "feature_2 is bigint, not int"
    )


def test_cleaning_validates_input_schemas_before_writing(spark, tmp_path):
    for period in ("hist", "new"):
        spark.range(1).write.parquet(str(tmp_path / f"{period}_transactions.parquet"))
    with pytest.raises(SchemaError):
        preparation.clean_transactions(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cleaning_reports_dropped_rows_and_unmapped_values(spark, tmp_path):
    purchases = [
        make_purchase(purchase_amount=5_999_999.0),
        make_purchase(purchase_amount=6e6, category_3="a"),
    ]
    merchants = [{"merchant_id": "M_1", "most_recent_sales_range": "F"}]
    folder = write_tables(
        tmp_path,
        hist_transactions=purchases,
        new_transactions=purchases,
        merchants=merchants,
    )
    preparation.clean_transactions(spark, folder, folder)
    preparation.clean_merchants(spark, folder, folder)

    cleaned_store = Store(spark, tmp_path / "cleaned")
    unmapped_issue = (2, "unmapped letter", "category_3", "a")
    dropped_issue = (2, "dropped row", "purchase_amount", "6000000.0")
    assert rows(cleaned_store.read("hist_transactions", "issues")) == [
        dropped_issue,
        unmapped_issue,
    ]
    assert rows(cleaned_store.read("new_transactions", "issues")) == [unmapped_issue]
    assert rows(cleaned_store.read("merchants", "issues").select("value")) == [("F",)]


def test_wide_table_of_small_counts_is_stored_compactly(spark, tmp_path):
    count_exprs = (f"pmod(xxhash64({n}, id), 8) AS count_{n}" for n in range(30))
    df = spark.range(0, 20_000, 1, 1).selectExpr("id", *count_exprs)
    assert_same_rows(Store(spark, tmp_path).write("counts", df), df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.2 * 30 * 20_000
    )


@pytest.mark.parametrize(
    ("text", "split"), [('a,"b"', True), ("", True), ('a"\n"b', False)]
)
def test_export_is_read_in_multiple_partitions_unless_multiline(
    spark, tmp_path, text, split
):
    escaped_text = text.replace('"', '""')
    export_path = tmp_path / "notes.csv"
    export_path.write_text(
        "id,note\n" + "".join(f'{n},"{escaped_text}"\n' for n in range(500))
    )
    schema = StructType.fromDDL("row_no bigint, id int, note string")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        imported_df = read_exports(spark, [str(export_path)], schema, multiline=True)
        assert (imported_df.rdd.getNumPartitions() > 1) == split
        assert rows(imported_df) == [(n, n, text) for n in range(500)]


def test_write_csv_splits_large_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_ROWS_PER_FILE", 40)
    df = spark.range(0, 100, 1, 1)
    folder = tmp_path / "export"
    write_csv(df, str(folder))
    assert len(list(folder.glob("*.csv"))) == 3
    assert rows(read_csv(spark, str(folder), df.schema)) == rows(df)
