"""Builders for small test input tables. All data is synthetic, including the malformed lines."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from spendprint.sources.schemas import TABLES

PURCHASE_LINE = "Y,C_1,88,N,1,A,80,M_1,-8,-0.7,2017-06-25 15:33:07,1.0,16,37"


def stored(money: float) -> float:
    """Convert a monetary amount to its normalised ``purchase_amount`` value."""
    return (money - 497.06) * 0.00150265118


def make_purchase(**overrides: object) -> dict:
    """Build a raw purchase record from default values and the given overrides."""
    return {
        "authorized_flag": "Y",
        "card_id": "C_1",
        "city_id": 7,
        "category_1": "N",
        "installments": 1,
        "category_3": "A",
        "merchant_category_id": 80,
        "merchant_id": "M_1",
        "month_lag": 0,
        "purchase_amount": stored(10),
        "purchase_date": datetime(2018, 2, 10, 12),
        "category_2": 1.0,
        "state_id": 3,
        "subsector_id": 5,
        **overrides,
    }


def make_lines(file_name: str, lines: Iterable[str], start: int = 1) -> list[dict]:
    """Build one record per line of a landed file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start)
    ]


def make_arrow_table(table: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. ``row_no`` defaults to the row's position."""
    numbered_records = [
        {"row_no": row_no, **record} for row_no, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered_records, to_arrow_schema(TABLES[table]))


def make_dataframe(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, records), TABLES[table])


def write_tables(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``input_dir`` as Parquet, leaving unspecified tables empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            input_dir / f"{table}.parquet",
        )
    return str(input_dir)


def land_file(input_dir: Path, table: str, records: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _make_card(rng: random.Random, card_id: str) -> dict:
    first_active_month = date(rng.randint(2015, 2017), rng.randint(1, 12), 1)
    edge_case_months = [None, date(2018, 4, 30), date(2019, 1, 1)]
    target = rng.choice(
        [None, rng.gauss(0, 2), _maybe_edge_case(rng, rng.gauss(0, 2), -30.0), -33.2]
    )
    return {
        "card_id": card_id,
        "first_active_month": _maybe_edge_case(
            rng, first_active_month, *edge_case_months
        ),
        "feature_1": 9 if card_id == "late" else rng.randint(1, 5),
        "feature_2": rng.randint(1, 3),
        "feature_3": rng.randint(0, 1),
        "target": None if card_id == "late" else target,
    }


def _purchases(
    rng: random.Random,
    count: int,
    card_ids: list[str],
    merchant_ids: list[str],
    month_lags: range,
) -> list[dict]:
    edge_case_timestamps = [
        datetime(2017, 10, 15, 0, 30),
        datetime(2017, 11, 24),
        datetime(2017, 12, 25),
        datetime(2017, 12, 25, 0, 0, 0, 1),
        datetime(2016, 1, 1, 23, 59, 59, 999_999),
        datetime(2018, 5, 20, 8),
    ]
    purchases = []
    for _ in range(count):
        card_id = (
            card_ids[8]
            if rng.random() < 1 / 3
            else card_ids[int(len(card_ids) * rng.random() ** 3)]
        )
        merchant_id = (
            merchant_ids[1] if rng.random() < 1 / 3 else rng.choice(merchant_ids)
        )
        amount = stored(
            9.9 if card_id.endswith("2") else round(rng.lognormvariate(4, 1.5), 2)
        )
        timestamp = datetime(2017, 1, 1) + timedelta(seconds=rng.randrange(484 * 86400))
        authorized_flag = "N" if card_id == "C_4" else rng.choice("YYYN")
        amounts = [amount, 0.0, -0.0, 6e6, 5_999_999.0]
        purchases.append(
            make_purchase(
                authorized_flag=_maybe_edge_case(rng, authorized_flag, "y", ""),
                card_id=card_id,
                city_id=_maybe_edge_case(rng, rng.randint(1, 9), -1, -2, 2**40),
                category_1=_maybe_edge_case(rng, rng.choice("YN"), "N ", "?"),
                installments=_maybe_edge_case(
                    rng, rng.choice([0, 1, 1, 2, 12]), -1, 999, 13, -5
                ),
                category_3=_maybe_edge_case(rng, rng.choice("ABC"), None, "a", "D", ""),
                merchant_category_id=_maybe_edge_case(rng, rng.randint(1, 300), -1),
                merchant_id=_maybe_edge_case(rng, merchant_id, None, "ONLINE"),
                month_lag=rng.choice(month_lags),
                purchase_amount=rng.choices(amounts, [300, 2, 1, 2, 1])[0],
                purchase_date=_maybe_edge_case(rng, timestamp, *edge_case_timestamps),
                category_2=_maybe_edge_case(
                    rng, float(rng.randint(1, 5)), None, 2.5, 0.0, 9.0
                ),
                state_id=_maybe_edge_case(rng, rng.randint(1, 3), -1),
                subsector_id=_maybe_edge_case(rng, rng.randint(1, 6), -1, 63, 127),
            )
        )
    purchases += [purchases[0]] * 40
    row_numbers = rng.sample(range(3 * len(purchases)), len(purchases))
    return [
        {**purchase, "row_no": row_no}
        for purchase, row_no in zip(purchases, row_numbers, strict=True)
    ]


def _make_merchant(rng: random.Random, merchant_id: str) -> dict:
    record = {
        "merchant_id": merchant_id,
        "city_id": rng.randint(-1, 126),
        "state_id": 127,
    }
    for name in ("numerical_1", "numerical_2"):
        normalised_count = (rng.randint(0, 9) - 5.79639) * 0.009914905
        record[name] = _maybe_edge_case(rng, normalised_count, None, float("inf"))
    for name in ("category_1", "category_4"):
        record[name] = _maybe_edge_case(rng, rng.choice("YN"), None, "y")
    for name in ("sales", "purchases"):
        record[f"most_recent_{name}_range"] = _maybe_edge_case(
            rng, rng.choice("ABCDE"), None, "F"
        )
        for months in (3, 6, 12):
            lag_average = round(rng.uniform(0.5, 2), 1)
            edge_cases = [None, 0.0, -1e-9, float("-inf")]
            record[f"avg_{name}_lag{months}"] = _maybe_edge_case(
                rng, lag_average, *edge_cases
            )
            record[f"active_months_lag{months}"] = _maybe_edge_case(
                rng, rng.randint(1, months), None
            )
    return record


def _make_card_lines() -> list[dict]:
    header = "first_active_month,card_id,feature_1,feature_2,feature_3,target"
    labelled = [
        header,
        "2017-06,C_1,5,2,1,-0.82",
        "2017-06,C_1,5,2,1,\r",
        ",C_2,1,1,0,3",
        header + "\r",
        "",
        "2017-13,C_3,1,1,0,1",
        "2017-6,C_3,1,1,0,1",
        "2017-06,,1,1,0,1",
        "2017-06,C_3,-1,1,0,1",
        "2017-06,C_3,1,1,0,1e2",
        "2017-06,C_3,1,1,0",
    ]
    reordered = [
        "feature_3,feature_2,feature_1,card_id,first_active_month\r",
        "0,2,4,C_9,2016-01",
    ]
    return [
        *make_lines("labelled.csv", labelled),
        *make_lines("labelled.csv", labelled[:3]),
        *make_lines("unlabelled.csv", reordered),
        *make_lines("headless.csv", labelled, start=2),
        *make_lines("other.csv", ["card_id,colour", "C_1,red"]),
    ]


def _make_manifests() -> list[dict]:
    feature_names = [
        *(
            "feature_2",
            "hist_price_skew",
            "target",
            "Feature_1",
            "feature_1 ",
            "feature_2",
        ),
        *(
            "sum_clv_ratio",
            "avg_rate_lag3_std",
            "n_hist_auth_purchase_date_max",
            "pca_feature_0",
        ),
    ]
    return [
        {"manifest": "main", "line_no": 100 - 3 * index, "feature_name": name}
        for index, name in enumerate(feature_names)
    ]
