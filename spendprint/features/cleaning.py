"""Clean raw purchases and merchants to produce the base tables for all features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendprint.domain import (
    AMOUNT_CAP,
    HIST,
    PAYMENT_TYPE_MAPPING,
    PURCHASE_DEFAULTS,
    ROW_NUMBER_COL,
    SIZE_GRADE_MAPPING,
    YES_NO,
)
from spendprint.functions.codes import finite_or_null, map_values
from spendprint.operators.columns import column_names

CategoryMappings = Mapping[str, Mapping[str, int]]

PURCHASE_CATEGORY_MAPPINGS = {
    "authorized_flag": YES_NO,
    "category_1": YES_NO,
    "category_3": PAYMENT_TYPE_MAPPING,
}
MERCHANT_CATEGORY_MAPPINGS = {
    "category_1": YES_NO,
    "category_4": YES_NO,
    "most_recent_sales_range": SIZE_GRADE_MAPPING,
    "most_recent_purchases_range": SIZE_GRADE_MAPPING,
}

# Copies of category_2 and category_3 before integer encoding. Features group by these columns so
# that distinct unexpected values do not collapse into one group.
REGION_COL = "region"
PAYMENT_TYPE_COL = "payment_kind"


def is_valid_purchase(period: str) -> Column:
    """Return the filter predicate for raw purchases. The amount cap applies only to history."""
    return F.col("purchase_amount") < AMOUNT_CAP if period == HIST else F.lit(True)


def filter_and_impute_purchases(raw_df: DataFrame, period: str) -> DataFrame:
    """Drop invalid purchases and impute missing merchant ids, regions and payment types."""
    return raw_df.filter(is_valid_purchase(period)).fillna(PURCHASE_DEFAULTS)


def clean_purchases(raw_df: DataFrame, period: str) -> DataFrame:
    """Apply `filter_and_impute_purchases` and integer-encode categories (null if unmapped).

    ``raw_df`` may be a streaming DataFrame.
    """
    return filter_and_impute_purchases(raw_df, period).withColumns(
        {
            REGION_COL: F.col("category_2"),
            PAYMENT_TYPE_COL: F.col("category_3"),
            "category_2": F.col("category_2").try_cast("int"),
            **_encode_categories(PURCHASE_CATEGORY_MAPPINGS),
        }
    )


def clean_merchants(raw_df: DataFrame) -> DataFrame:
    """Integer-encode categories and replace infinite values with null, keeping all rows."""
    finite_exprs = {
        name: finite_or_null(name) for name in column_names(raw_df, kind=DoubleType)
    }
    return raw_df.withColumns(
        {**finite_exprs, **_encode_categories(MERCHANT_CATEGORY_MAPPINGS)}
    )


def find_purchase_issues(raw_df: DataFrame, period: str) -> DataFrame:
    """Report what cleaning drops or nulls: ``row_no``, ``issue``, ``column_name`` and ``value``."""
    dropped_row_check = F.when(
        ~is_valid_purchase(period),
        _build_issue_struct("dropped row", "purchase_amount"),
    )
    return _find_issues(
        raw_df, [dropped_row_check, *_build_unmapped_checks(PURCHASE_CATEGORY_MAPPINGS)]
    )


def find_merchant_issues(raw_df: DataFrame) -> DataFrame:
    """Report unmapped categories that cleaning nulls, using the `find_purchase_issues` schema."""
    return _find_issues(raw_df, _build_unmapped_checks(MERCHANT_CATEGORY_MAPPINGS))


def _encode_categories(mappings: CategoryMappings) -> dict[str, Column]:
    return {name: map_values(name, mapping) for name, mapping in mappings.items()}


def _build_unmapped_checks(mappings: CategoryMappings) -> list[Column]:
    return [
        F.when(
            ~F.col(name).isin(*mapping), _build_issue_struct("unmapped letter", name)
        )
        for name, mapping in mappings.items()
    ]


def _build_issue_struct(issue: str, column: str) -> Column:
    return F.struct(
        F.lit(issue).alias("issue"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def _find_issues(raw_df: DataFrame, checks: list[Column]) -> DataFrame:
    invalid_df = raw_df.filter(F.coalesce(*checks).isNotNull())
    return invalid_df.select(ROW_NUMBER_COL, F.inline(F.array(*checks))).filter(
        "issue IS NOT NULL"
    )
