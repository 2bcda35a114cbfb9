"""Domain constants: key columns, category mappings, scaling parameters and reference dates."""

from datetime import date
from typing import NamedTuple

CARD_ID_COL = "card_id"
MERCHANT_ID_COL = "merchant_id"
ROW_NUMBER_COL = "row_no"
TARGET_COL = "target"
FOLD_COL = "fold"
CARD_CATEGORICAL_COLS = ("feature_1", "feature_2", "feature_3")

# Every card has a reference month. "hist" runs up to it, "new" is the two months after it, and
# month_lag is the offset from it in months.
HIST = "hist"
NEW = "new"
PERIODS = (HIST, NEW)
MONTH_LAGS = {HIST: range(-13, 1), NEW: range(1, 3)}


class Scale(NamedTuple):
    """Normalisation parameters. The original value is ``stored / divisor + offset``."""

    divisor: float
    offset: float
    digits: int


MONEY_SCALE = Scale(divisor=0.00150265118, offset=497.06, digits=2)
MERCHANT_COUNT_SCALE = Scale(divisor=0.009914905, offset=5.79639, digits=0)

# Historical amounts at or above this normalised value are recording errors.
AMOUNT_CAP = 6_000_000
# Loyalty scores below this threshold form a separate cluster, far from all other scores.
OUTLIER_THRESHOLD = -30

UNKNOWN_ID = -1
INSTALLMENT_SENTINELS = (-1, 999)
INSTALLMENT_COUNTS = range(0, 13)

# Defaults used to impute missing purchase fields.
PURCHASE_DEFAULTS = {MERCHANT_ID_COL: "M_0", "category_2": 1.0, "category_3": "A"}

# Numeric encodings of categorical letter codes, used as model inputs.
YES_NO = {"Y": 1, "N": 0}
PAYMENT_TYPE_MAPPING = {"A": 0, "B": 1, "C": 2}
SIZE_GRADE_MAPPING = {"A": 5, "B": 4, "C": 3, "D": 2, "E": 1}
REGIONS = range(1, 6)

# Lengths, in months, of the activity windows in the merchants table.
MERCHANT_WINDOWS = (3, 6, 12)

HISTORY_START = date(2017, 1, 1)
HISTORY_END = date(2018, 2, 28)
LAST_PURCHASE_DAY = date(2018, 4, 30)
SCORING_DAY = date(2018, 5, 1)

# Gift-giving holidays that affect spending in the preceding days.
HOLIDAYS = {
    "mothers_day_2017": date(2017, 6, 4),
    "valentine_day_2017": date(2017, 6, 12),
    "fathers_day_2017": date(2017, 8, 13),
    "children_day_2017": date(2017, 10, 12),
    "black_friday_2017": date(2017, 11, 24),
    "christmas_day_2017": date(2017, 12, 25),
}
