"""Jobs that clean the raw tables and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from spendprint.domain import PERIODS, TARGET_COL
from spendprint.features import cards, cleaning
from spendprint.features.store import FeatureStore
from spendprint.operators.columns import label_split_conditions
from spendprint.operators.joins import union_tables, union_with_source
from spendprint.session import parallel_map
from spendprint.sources.inputs import Inputs
from spendprint.sources.schemas import PURCHASES
from spendprint.sources.store import ROWS, Store


def prepare_cards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each card's outlier flag, age and outlier statistics for its three categorical features.

    Writes ``cleaned/cards`` with a ``labelled`` and an ``unlabelled`` table.
    """
    inputs = Inputs(spark, input_dir)
    prepared_df = cards.prepare_cards(inputs.read("cards"))
    with _get_cleaned_store(inputs, output_dir, "cards").replacing("cards") as version:
        return union_tables(
            version.write_split(
                prepared_df, label_split_conditions(TARGET_COL)
            ).values()
        )


def clean_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop historical amount outliers, then impute nulls and encode categories in both periods.

    Writes ``cleaned/<period>_transactions``, each with an ``issues`` table of dropped rows and
    unknown category codes.
    """
    inputs = Inputs(spark, input_dir)
    output_dir = Store(spark, output_dir).root
    inputs.check(*(f"{period}_transactions" for period in PERIODS))

    def clean_period(period: str) -> tuple[str, DataFrame]:
        raw_df = inputs.purchases(period)
        parts = {
            ROWS: cleaning.clean_purchases(raw_df, period),
            "issues": cleaning.find_purchase_issues(raw_df, period),
        }
        table = f"{period}_transactions"
        return (
            period,
            _get_cleaned_store(inputs, output_dir, table).write_parts(table, parts)[
                ROWS
            ],
        )

    cleaned_df = union_with_source(
        dict(parallel_map(spark, clean_period, PERIODS)), "period"
    )
    return cleaned_df.select("period", *PURCHASES.names)


def clean_merchants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode merchant flags and size ranges as integers and replace infinite values with null.

    Writes ``cleaned/merchants`` with an ``issues`` table of unknown category codes.
    """
    inputs = Inputs(spark, input_dir)
    raw_df = inputs.read("merchants")
    parts = {
        ROWS: cleaning.clean_merchants(raw_df),
        "issues": cleaning.find_merchant_issues(raw_df),
    }
    return _get_cleaned_store(inputs, output_dir, "merchants").write_parts(
        "merchants", parts
    )[ROWS]


def _get_cleaned_store(inputs: Inputs, output_dir: str | None, table: str) -> Store:
    return FeatureStore(inputs, Store(inputs.spark, output_dir)).section(
        "cleaned", table
    )
