"""Tests for URL blocklist and allowlist matching. All URLs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

import pytest

from spendprint.llm import jobs
from spendprint.llm.url_lists import match_url_rules, build_validity_intervals
from spendprint.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import plan, rows

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "pattern string, day date, action string"
MARCH, MAY, JULY = (date(2024, month, 1) for month in (3, 5, 7))
SPRING = datetime(2024, 4, 9, 12)

URL_LIST = [
    ("spam.test", MARCH, "block"),
    ("HTTP://Spam.Test./", date(2024, 4, 1), " Block "),
    ("spam.test", MAY, "remove"),
    ("spam.test", JULY, "remove"),
    ("spam.test", JULY, "block"),
    ("good.spam.test", MARCH, "allow"),
    ("news.test/ads/", MARCH, "block"),
    (None, MARCH, "block"),
    ("", MARCH, "block"),
    ("news.test", None, "block"),
    ("news.test", MARCH, "frown"),
    ("news.test", MARCH, None),
]


def test_builds_validity_intervals_from_entries(spark):
    assert rows(
        build_validity_intervals(
            create_small_dataframe(spark, URL_LIST * 2, ENTRIES_SCHEMA)
        )
    ) == [
        ("good.spam.test", "allow", MARCH, None),
        ("news.test/ads", "block", MARCH, None),
        ("spam.test", "block", MARCH, MAY),
        ("spam.test", "block", JULY, None),
    ]


def test_matches_most_specific_rule_active_at_fetch_time(spark):
    cases = [
        ("http://spam.test/", datetime(2024, 2, 29, 23, 59, 59), None),
        ("http://spam.test/", datetime(2024, 3, 1), "spam.test"),
        ("http://spam.test/", datetime(2024, 5, 1), None),
        ("http://spam.test/", None, "spam.test"),
        (" https://me@WWW.Spam.test.:8080?q=/x ", SPRING, "spam.test"),
        ("http://" + "a." * 50_000 + "spam.test/" + "b/" * 50_000, SPRING, "spam.test"),
        ("https://a.good.spam.test/x", SPRING, "good.spam.test"),
        ("https://notspam.test/spam.test", SPRING, None),
        ("https://spam.test@news.test/", SPRING, None),
        ("news.test//ads/1#top", SPRING, "news.test/ads"),
        ("https://news.test/adsorption", SPRING, None),
        ("https://news.test/Ads", SPRING, None),
        ("not a url", SPRING, None),
        ("", SPRING, None),
        (None, None, None),
    ]
    case_rows = [(page_id, *case) for page_id, case in enumerate(cases)]
    case_rows += [case_rows[1], (None, *cases[1])]
    captures = with_conflicting_columns(
        create_small_dataframe(spark, [row[:3] for row in case_rows], CAPTURES_SCHEMA),
        "pattern",
    )
    result_df = match_url_rules(
        captures,
        with_conflicting_columns(
            create_small_dataframe(spark, URL_LIST, ENTRIES_SCHEMA), "rank"
        ),
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan(result_df))
    actual = result_df.select(
        "page_id", "url", "fetched_at", "pattern", "kept"
    ).collect()
    expected = [(*row, row[3] in (None, "good.spam.test")) for row in case_rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_paths_are_normalised_before_matching(spark):
    entries = [
        ("news.test/ads/top", MARCH, "block"),
        ("news.test/x/../%7Eme/a+b", MARCH, "block"),
    ]
    blocked_paths = [
        "%61ds/t%6Fp",
        "./ads/./top",
        "x/../ads/top",
        "../../ads/top",
        "ads/x/%2e%2E/top",
    ]
    blocked_paths += [
        "ads/top/%",
        "ads/top/x/..",
        "~me/a+b",
        "x/" * 20_000 + "../" * 20_000 + "ads/top",
    ]
    allowed_paths = [
        "ads/top/..",
        "ads%2Ftop",
        "%2561ds/top",
        "ads/.../top",
        "~me/a%20b",
        "%zz/%E9",
        "..",
    ]
    input_rows = [
        (n, f"https://news.test/{path}", SPRING)
        for n, path in enumerate(blocked_paths + allowed_paths)
    ]
    input_dfs = create_small_dataframe(
        spark, input_rows, CAPTURES_SCHEMA
    ), create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
    actual = rows(match_url_rules(*input_dfs).select("page_id", "kept"))
    assert actual == [(n, n >= len(blocked_paths)) for n in range(len(input_rows))]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_results_match_point_in_time_replay(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(9)
    hosts = ["hot.test"] * 3 + [
        "a.hot.test",
        "b.a.hot.test",
        "other.test",
        "x.other.test",
    ]
    actions = ["block", "allow", "remove"]

    def make_url():
        return "/".join([rng.choice(hosts), *rng.choices("pq", k=rng.randrange(3))])

    def make_timestamp():
        return SPRING + timedelta(hours=rng.randrange(24 * 40))

    entries = [
        (make_url(), make_timestamp().date(), rng.choice(actions)) for _ in range(300)
    ]
    captures = [
        (page_id, f"https://{make_url()}", make_timestamp()) for page_id in range(900)
    ]

    def match_by_replay(url, fetched_at):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[1], -actions.index(entry[2]))
        )
        state = {
            pattern: action
            for pattern, day, action in sorted_entries
            if day <= fetched_at.date()
        }
        host, *path = url.removeprefix("https://").split("/")
        active_matches = []
        for pattern, action in state.items():
            domain, *prefix = pattern.split("/")
            is_match = (
                f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
            )
            if is_match and action != "remove":
                active_matches.append((len(domain), len(prefix), pattern, action))
        return max(active_matches)[2:] if active_matches else (None, None)

    input_dfs = create_small_dataframe(
        spark, captures, CAPTURES_SCHEMA
    ), create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
    actual = rows(match_url_rules(*input_dfs).select("page_id", "pattern", "action"))
    assert actual == [
        (page_id, *match_by_replay(url, fetched_at))
        for page_id, url, fetched_at in captures
    ]


def test_empty_url_list_keeps_all_rows_and_empty_captures_return_no_rows(
    spark, tmp_path
):
    captures = create_small_dataframe(
        spark, [(1, "http://spam.test", SPRING)] * 25_000, CAPTURES_SCHEMA
    )
    captures.write.parquet(str(tmp_path / "captures.parquet"))
    create_small_dataframe(spark, [], ENTRIES_SCHEMA).write.parquet(
        str(tmp_path / "url_list.parquet")
    )
    assert jobs.url_verdicts(spark, str(tmp_path)).filter("kept").count() == 25_000
    assert (
        match_url_rules(
            captures.limit(0), create_small_dataframe(spark, URL_LIST, ENTRIES_SCHEMA)
        ).count()
        == 0
    )
