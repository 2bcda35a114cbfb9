"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_INTEGER_WIDTHS = ("tinyint", "smallint", "int", "bigint")


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CARDS = _table(
    card_id=_TEXT,
    first_active_month=DateType(),
    feature_1=_INT,
    feature_2=_INT,
    feature_3=_INT,
    target=_DOUBLE,
)

PURCHASES = _table(
    row_no=_BIGINT,
    authorized_flag=_TEXT,
    card_id=_TEXT,
    city_id=_BIGINT,
    category_1=_TEXT,
    installments=_INT,
    category_3=_TEXT,
    merchant_category_id=_BIGINT,
    merchant_id=_TEXT,
    month_lag=_INT,
    purchase_amount=_DOUBLE,
    purchase_date=TimestampNTZType(),
    category_2=_DOUBLE,
    state_id=_BIGINT,
    subsector_id=_BIGINT,
)

MERCHANTS = _table(
    row_no=_BIGINT,
    merchant_id=_TEXT,
    merchant_group_id=_BIGINT,
    merchant_category_id=_BIGINT,
    subsector_id=_BIGINT,
    numerical_1=_DOUBLE,
    numerical_2=_DOUBLE,
    category_1=_TEXT,
    most_recent_sales_range=_TEXT,
    most_recent_purchases_range=_TEXT,
    avg_sales_lag3=_DOUBLE,
    avg_purchases_lag3=_DOUBLE,
    active_months_lag3=_INT,
    avg_sales_lag6=_DOUBLE,
    avg_purchases_lag6=_DOUBLE,
    active_months_lag6=_INT,
    avg_sales_lag12=_DOUBLE,
    avg_purchases_lag12=_DOUBLE,
    active_months_lag12=_INT,
    category_4=_TEXT,
    city_id=_BIGINT,
    state_id=_BIGINT,
    category_2=_INT,
)

PREDICTIONS = _table(card_id=_TEXT, target=_DOUBLE)
LINES = _table(file_name=_TEXT, line_no=_BIGINT, line_text=_TEXT)
MANIFESTS = _table(manifest=_TEXT, line_no=_BIGINT, feature_name=_TEXT)

TABLES = {
    "cards": CARDS,
    "hist_transactions": PURCHASES,
    "new_transactions": PURCHASES,
    "merchants": MERCHANTS,
    "prediction_template": PREDICTIONS,
    "transaction_lines": LINES,
    "card_lines": LINES,
    "feature_manifests": MANIFESTS,
}
FEATURE_TABLES = ("cards", "hist_transactions", "new_transactions", "merchants")
TYPED_TABLES = (*FEATURE_TABLES, "prediction_template")


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError`, listing every mismatch, unless ``actual`` can be read as ``expected``.

    Extra columns and narrower integers are accepted, so compacted tables remain valid input.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual_type = actual_types[field.name].simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, IntegralType) and isinstance(expected, IntegralType):
        actual_rank, expected_rank = (
            _INTEGER_WIDTHS.index(dtype.simpleString()) for dtype in (actual, expected)
        )
        return actual_rank <= expected_rank
    return actual == expected
