"""Column expressions for monetary amounts and derived ratios."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.domain import MONEY_SCALE, Scale


def restore_scale(column: str, scale: Scale) -> Column:
    """Restore a normalized column to its original scale, rounding half to even."""
    rounding_factor = 10.0**scale.digits
    return (
        F.rint((F.col(column) / scale.divisor + scale.offset) * rounding_factor)
        / rounding_factor
    )


def to_money(column: str = "purchase_amount") -> Column:
    """Convert a normalized purchase amount to currency units, rounded to the cent."""
    return restore_scale(column, MONEY_SCALE)


def shifted_log1p(column: str, lower_bound: float | None) -> Column:
    """Compute ``ln(1 + (value - lower_bound))`` to reduce the skew of possibly negative amounts."""
    return F.log1p(F.col(column) - F.lit(lower_bound).cast("double"))


def amount_ratios(
    amount_col: str,
    price_offset: float,
    month_offset: float,
    get_column: Callable[[str], Column] = F.col,
) -> dict[str, Column]:
    """Return the amount per installment and the amount multiplied and divided by its age in months.

    The offsets are added to the denominators. Division by zero returns null. ``get_column``
    resolves ``amount_col``, ``installments`` and ``month_diff``.
    """
    amount = get_column(amount_col)
    months = get_column("month_diff")
    return {
        "price": F.try_divide(amount, get_column("installments") + float(price_offset)),
        "duration": amount * months,
        "amount_month_ratio": F.try_divide(amount, months + float(month_offset)),
    }


def lifetime_value(prefix: str) -> Column:
    """Compute customer lifetime value from a period's profile: frequency * spend / recency."""
    return F.try_divide(
        F.col(f"{prefix}card_id_count") * F.col(f"{prefix}purchase_amount_sum"),
        F.col(f"{prefix}month_diff_mean"),
    )
