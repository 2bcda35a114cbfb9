"""Jobs that derive, encode and export purchase-level features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendprint.domain import (
    CARD_ID_COL,
    HIST,
    MERCHANT_ID_COL,
    NEW,
    PAYMENT_TYPE_MAPPING,
    PERIODS,
    PURCHASE_DEFAULTS,
    REGIONS,
    ROW_NUMBER_COL,
    YES_NO,
)
from spendprint.features import cleaning, merchants, profiles
from spendprint.functions.dates import calendar_parts
from spendprint.operators.aggregate import output_names
from spendprint.operators.encode import label_encode, one_hot, with_level_stats
from spendprint.operators.joins import union_with_source, estimate_table_bytes
from spendprint.operators.sparse import sparse_rows, write_sparse_rows
from spendprint.sources.inputs import Inputs
from spendprint.sources.manifests import save_manifest
from spendprint.sources.scratch import materialize
from spendprint.sources.store import Store

_MERCHANT_DETAILS = (
    "numerical_1",
    "avg_sales_lag3",
    "avg_purchases_lag3",
    "active_months_lag12",
    "merchant_category_1",
    "category_4",
    "most_recent_sales_range",
)
_SPARSE_FIELDS = (
    "authorized_flag",
    "city_id",
    "category_1",
    "category_3",
    "merchant_category_id",
    "month_lag",
    "category_2",
    "state_id",
    "subsector_id",
)
_SPARSE_NUMBERS = ("installments", "month_lag")


def purchase_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the features that the card profile aggregates, for each historical purchase."""
    history_df = cleaning.clean_purchases(
        Inputs(spark, input_dir).purchases(HIST), HIST
    )
    with_days_df = profiles.with_days_since_first(history_df)
    features_df = profiles.add_purchase_features(
        with_days_df.withColumn("log_amount", profiles.log_amount(history_df))
    )
    return features_df.select(
        ROW_NUMBER_COL,
        CARD_ID_COL,
        F.col("purchase_amount").alias("money"),
        "log_amount",
        "installments",
        *calendar_parts("purchase_date"),
        "age_days",
        "month_diff",
        "price",
        "duration",
        "amount_month_ratio",
        "days_since_first",
    )


def enrich_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join each purchase to the first record for its merchant.

    Missing attributes stay null for historical purchases and become 0 for new-merchant purchases.
    """
    inputs = Inputs(spark, input_dir)
    merchants_df = cleaning.clean_merchants(inputs.read("merchants")).withColumns(
        {
            "merchant_row_no": F.col(ROW_NUMBER_COL),
            "merchant_category_1": F.col("category_1"),
        }
    )
    lookup_df = merchants.deduplicate_merchants(
        merchants_df, ["merchant_row_no", *_MERCHANT_DETAILS]
    )
    lookup_bytes = estimate_table_bytes(lookup_df)

    def enrich_period(period: str) -> DataFrame:
        purchases_df = cleaning.filter_and_impute_purchases(
            inputs.purchases(period), period
        )
        zero_fill_cols = _MERCHANT_DETAILS if period == NEW else ()
        return merchants.enrich(
            purchases_df.select(ROW_NUMBER_COL, CARD_ID_COL, MERCHANT_ID_COL),
            lookup_df,
            zero_fill_cols,
            lookup_bytes,
        )

    enriched_df = union_with_source(
        {period: enrich_period(period) for period in PERIODS}, "period"
    )
    return enriched_df.select("period", ROW_NUMBER_COL, CARD_ID_COL, *lookup_df.columns)


def one_hot_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each historical purchase's region, payment type and two flags."""
    levels = {
        "category_2": [*REGIONS, None],
        "category_3": [*PAYMENT_TYPE_MAPPING, None],
        "authorized_flag": sorted(YES_NO),
        "category_1": sorted(YES_NO),
    }
    history_df = (
        Inputs(spark, input_dir)
        .purchases(HIST)
        .select(ROW_NUMBER_COL, CARD_ID_COL, *levels)
    )
    return one_hot(history_df, levels, drop_first_binary=True).drop(*levels)


def label_encode_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label encode the string columns of historical purchases as dense integers in sorted order."""
    columns = ["authorized_flag", "category_1", "category_3", MERCHANT_ID_COL]
    # Treat a missing payment type as a separate category that sorts after the known ones.
    defaults = {"category_3": "D", MERCHANT_ID_COL: PURCHASE_DEFAULTS[MERCHANT_ID_COL]}
    history_df = Inputs(spark, input_dir).purchases(HIST).fillna(defaults)
    return label_encode(history_df, columns).select(
        ROW_NUMBER_COL, CARD_ID_COL, *(f"{name}_code" for name in columns)
    )


def attach_group_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add log amount statistics by region, payment type and merchant to historical purchases."""
    group_cols = ["category_2", "category_3", MERCHANT_ID_COL]
    stats = ["mean", "min", "max", "sum"]
    with_stats_df = with_level_stats(
        _load_history_with_log_amount(spark, input_dir), group_cols, "log_amount", stats
    )
    return with_stats_df.select(
        ROW_NUMBER_COL,
        CARD_ID_COL,
        "log_amount",
        *output_names(dict.fromkeys(group_cols, stats)),
    )


def export_sparse_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history as ``label field:code:1`` lines for a field-aware factorization machine.

    The label is the integer part of the log amount. Writes the ``sparse_rows`` text files in row
    order, and the ``sparse_fields`` manifest.
    """
    return _export_sparse(
        _load_history_with_log_amount(spark, input_dir), Store(spark, output_dir)
    )


def sparse_rows_with_numbers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export rows like `export_sparse_rows`, with installments and month lag as numeric fields.

    Numeric fields come first, as ``field:field:value``, and sentinel installment counts are
    omitted. Writes the files under ``with_numbers``.
    """
    history_df = profiles.nullify_installment_sentinels(
        _load_history_with_log_amount(spark, input_dir)
    )
    output_store = Store(spark, output_dir).section("with_numbers")
    return _export_sparse(history_df, output_store, _SPARSE_NUMBERS)


def _export_sparse(
    history_df: DataFrame, output_store: Store, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    categorical_cols = [name for name in _SPARSE_FIELDS if name not in numeric_cols]
    # Materialize first because the sort scans its input twice, once to sample partition bounds.
    sparse_df = materialize(
        sparse_rows(
            history_df, "log_amount", categorical_cols, ROW_NUMBER_COL, numeric_cols
        )
    )
    with output_store.replacing("sparse_rows") as version:
        write_sparse_rows(sparse_df, ROW_NUMBER_COL, version.path())
    save_manifest(output_store, "sparse_fields", [*numeric_cols, *categorical_cols])
    return sparse_df


def _load_history_with_log_amount(spark: SparkSession, input_dir: str) -> DataFrame:
    history_df = cleaning.filter_and_impute_purchases(
        Inputs(spark, input_dir).purchases(HIST), HIST
    )
    return history_df.withColumn("log_amount", profiles.log_amount(history_df))
