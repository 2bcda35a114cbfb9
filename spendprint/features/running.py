"""Per-card aggregates that are updated incrementally, without rescanning earlier purchases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.domain import CARD_ID_COL, MERCHANT_ID_COL
from spendprint.features.merchants import ATTRIBUTES_SPEC, enrich, deduplicate_merchants
from spendprint.functions.amounts import to_money
from spendprint.operators.joins import estimate_table_bytes
from spendprint.sources.changelog import ChangeLog
from spendprint.sources.scratch import materialize, materialized
from spendprint.sources.store import ROWS, Store, Version

_KNOWN_MERCHANTS = "known_merchants"
# Filter null keys up front, so both joins on the pairs get the same plan and reuse its shuffle.
_IS_COMPLETE_PAIR = f"{CARD_ID_COL} IS NOT NULL AND {MERCHANT_ID_COL} IS NOT NULL"

# Merge a card's stored totals (a) with those of an increment (b). Squared deviations follow Chan,
# Golub and LeVeque (1979), which avoids the catastrophic cancellation of a sum of squares.
_PROFILE_MERGE_EXPRS = {
    "purchases": "a.purchases + b.purchases",
    "approved_purchases": "a.approved_purchases + b.approved_purchases",
    "money_sum": "a.money_sum + b.money_sum",
    "money_deviations": """
        a.money_deviations + b.money_deviations
        + pow(a.money_sum / a.purchases - b.money_sum / b.purchases, 2)
          * a.purchases * b.purchases / (a.purchases + b.purchases)""",
    "money_min": "least(a.money_min, b.money_min)",
    "money_max": "greatest(a.money_max, b.money_max)",
    "first_purchase": "least(a.first_purchase, b.first_purchase)",
    "last_purchase": "greatest(a.last_purchase, b.last_purchase)",
    "merchant_count": "a.merchant_count + b.merchant_count",
    "inserted_by": "a.inserted_by",
    "changed_by": "b.changed_by",
}


class IncrementalProfile:
    """A stored block of counts, amount statistics, dates and distinct merchant counts per card."""

    def __init__(self, store: Store, name: str) -> None:
        keys = {ROWS: [CARD_ID_COL], _KNOWN_MERCHANTS: [CARD_ID_COL, MERCHANT_ID_COL]}
        self._log = ChangeLog(store, name, keys, bucket_by=CARD_ID_COL)

    @property
    def notes(self) -> Mapping[str, object]:
        """The metadata recorded with the latest increment."""
        return self._log.notes

    @property
    def applied(self) -> list[str]:
        """The labels of the increments applied so far."""
        return self._log.applied

    def add(self, label: str, purchases: DataFrame, **metadata: object) -> bool:
        """Merge in cleaned purchases, unless an increment with this label was already applied.

        Returns whether this call applied it. Only the cards in the increment are written.
        """
        if label in self.applied:
            return False
        with self._log.applying(label) as increment:
            increment.notes.update(metadata)
            pairs = (
                purchases.select(CARD_ID_COL, MERCHANT_ID_COL)
                .filter(_IS_COMPLETE_PAIR)
                .distinct()
            )
            if self.applied:
                # Prefilter the stored pairs to avoid shuffling them when the increment is small.
                existing_pairs = self._log.read(_KNOWN_MERCHANTS, matching=pairs)
                pairs = pairs.join(
                    existing_pairs, [CARD_ID_COL, MERCHANT_ID_COL], "anti"
                )
            new_pairs = self._log.write(increment, pairs, _KNOWN_MERCHANTS)
            totals = _aggregate_profile_totals(purchases, new_pairs, label)
            _upsert_totals(increment, self._log, totals, _PROFILE_MERGE_EXPRS)
        return True

    def read(self) -> DataFrame:
        """Read the current profile. ``change`` shows how the latest increment affected each card."""
        latest_label = self.applied[-1]
        change_type = (
            F.when(F.col("inserted_by") == latest_label, "inserted")
            .when(F.col("changed_by") == latest_label, "updated")
            .otherwise("kept")
        )
        squared_deviations_sql = "if(money_min = money_max, 0, money_deviations)"
        return self._log.read().select(
            CARD_ID_COL,
            "purchases",
            "approved_purchases",
            "money_sum",
            F.expr("money_sum / purchases AS money_mean"),
            F.expr(
                f"sqrt(try_divide({squared_deviations_sql}, purchases - 1)) AS money_std"
            ),
            "money_min",
            "money_max",
            "first_purchase",
            "last_purchase",
            "merchant_count",
            change_type.alias("change"),
        )


class IncrementalMerchantAttributes:
    """A stored block of sums and means of merchant attributes per card, treating nulls as 0."""

    def __init__(self, store: Store, name: str, merchants: DataFrame) -> None:
        self._log = ChangeLog(store, name, {ROWS: [CARD_ID_COL]}, bucket_by=CARD_ID_COL)
        merchant_lookup = deduplicate_merchants(merchants, ATTRIBUTES_SPEC).withColumn(
            "listed", F.lit(True)
        )
        self._listings = materialize(merchant_lookup)
        self._size = estimate_table_bytes(self._listings)

    def add(self, label: str, purchases: DataFrame) -> bool:
        """Merge in purchases at most once per label. See `IncrementalProfile.add`."""
        if label in self._log.applied:
            return False
        enriched = enrich(
            purchases.select(CARD_ID_COL, MERCHANT_ID_COL),
            self._listings,
            ATTRIBUTES_SPEC,
            self._size,
        )
        totals = enriched.groupBy(CARD_ID_COL).agg(
            F.count("*").alias("purchases"),
            F.count_if(F.isnull("listed")).alias("unmatched_purchases"),
            *(F.sum(name).alias(f"{name}_sum") for name in ATTRIBUTES_SPEC),
        )
        merge_exprs = {
            name: f"a.{name} + b.{name}"
            for name in totals.columns
            if name != CARD_ID_COL
        }
        with self._log.applying(label) as increment:
            _upsert_totals(increment, self._log, totals, merge_exprs)
        return True

    def read(self) -> DataFrame:
        """Read the current purchase counts and attribute sums and means for each card."""
        select_exprs = [CARD_ID_COL, "purchases", "unmatched_purchases"]
        for name in ATTRIBUTES_SPEC:
            select_exprs += [f"{name}_sum", f"{name}_sum / purchases AS {name}_mean"]
        return self._log.read().selectExpr(*select_exprs)


def _aggregate_profile_totals(
    purchases: DataFrame, new_pairs: DataFrame, label: str
) -> DataFrame:
    totals = (
        purchases.withColumn("money", to_money())
        .groupBy(CARD_ID_COL)
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("authorized_flag") == 1).alias("approved_purchases"),
            F.sum("money").alias("money_sum"),
            (F.var_pop("money") * F.count("*")).alias("money_deviations"),
            F.min("money").alias("money_min"),
            F.max("money").alias("money_max"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )
    merchant_counts = new_pairs.groupBy(CARD_ID_COL).agg(
        F.count("*").alias("merchant_count")
    )
    return (
        totals.join(merchant_counts, CARD_ID_COL, "left")
        .fillna(0, "merchant_count")
        .withColumns({"inserted_by": F.lit(label), "changed_by": F.lit(label)})
    )


def _upsert_totals(
    increment: Version,
    changelog: ChangeLog,
    totals: DataFrame,
    merge_exprs: Mapping[str, str],
) -> None:
    """Upsert an increment's totals, combining them with existing rows using ``merge_exprs``."""
    if not changelog.applied:
        changelog.write(increment, totals)
        return
    upsert_exprs = [
        f"if(a.purchases IS NULL, b.{name}, {expr}) AS {name}"
        for name, expr in merge_exprs.items()
    ]
    # Materialize the totals so their size is known and a small batch avoids shuffling the table.
    with materialized(totals) as batch:
        existing_totals = changelog.read(matching=batch.select(CARD_ID_COL))
        joined = batch.alias("b").join(existing_totals.alias("a"), CARD_ID_COL, "left")
        changelog.write(increment, joined.selectExpr(CARD_ID_COL, *upsert_exprs))
