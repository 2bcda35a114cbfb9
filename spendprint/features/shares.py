"""Features measuring the fraction of a card's purchases that meet a condition."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendprint.domain import (
    HIST,
    HOLIDAYS,
    INSTALLMENT_SENTINELS,
    NEW,
    PAYMENT_TYPE_MAPPING,
    REGIONS,
    UNKNOWN_ID,
)
from spendprint.features.cleaning import REGION_COL
from spendprint.functions.dates import in_run_up
from spendprint.functions.naming import format_level_name
from spendprint.functions.statistics import build_flag_statistic_sql
from spendprint.operators.aggregate import SUM_MEAN_STD
from spendprint.operators.tally import Tally

# Too few new-merchant purchases precede the June holidays for those features to be useful.
PERIOD_HOLIDAYS = {
    HIST: HOLIDAYS,
    NEW: {name: day for name, day in HOLIDAYS.items() if day.month > 6},
}

# Each of these maps a flag name to a SQL predicate on cleaned purchases.
CATEGORY_FLAGS = {
    **{f"category_2_{region}": f"{REGION_COL} = {region}" for region in REGIONS},
    **{
        f"category_3_{code}": f"category_3 = {code}"
        for code in PAYMENT_TYPE_MAPPING.values()
    },
}
INSTALLMENT_FLAGS = {
    **{
        f"installments_{format_level_name(n)}": f"installments = {n}"
        for n in INSTALLMENT_SENTINELS
    },
    "installments_exception": f"installments IN {INSTALLMENT_SENTINELS}",
}
UNKNOWN_ID_FLAGS = {
    f"{field}_minus_one": f"{field}_id = {UNKNOWN_ID}"
    for field in ("city", "merchant_category", "subsector")
}


def flag_shares(flags: Mapping[str, str]) -> Tally:
    """Define the per-card sum, mean and standard deviation of each flag."""
    return _build_flag_aggregation(
        {name: F.expr(predicate) for name, predicate in flags.items()}, SUM_MEAN_STD
    )


def holiday_shares(holidays: Mapping[str, date] = HOLIDAYS, days: int = 30) -> Tally:
    """Define the per-card fraction of purchases made within ``days`` days before each holiday."""
    flags = {
        name: in_run_up("purchase_date", day, days) for name, day in holidays.items()
    }
    return _build_flag_aggregation(flags, ["mean"])


def _build_flag_aggregation(flags: Mapping[str, Column], stats: Sequence[str]) -> Tally:
    formulas = {
        f"{name}_{stat}": build_flag_statistic_sql(stat, f"{{{name}}}")
        for name in flags
        for stat in stats
    }
    return Tally(flags, formulas=formulas)
