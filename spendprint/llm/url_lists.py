"""Point-in-time matching of captured URLs against blocklists and allowlists as of fetch time.

A list is a changelog of dated entries with these columns:

===========  ================================================================================
``pattern``  a domain, which covers its subdomains, optionally followed by a path, which covers
             its subpaths: ``example.org`` or ``example.org/forum/spam``
``day``      the effective date; the entry applies from the start of that day
``action``   ``block``, ``allow``, or ``remove`` to delete the pattern from the list
===========  ================================================================================

Each entry applies until the next one for its pattern. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendprint.llm.columns import evaluate_once
from spendprint.operators.joins import lookup_join
from spendprint.operators.reshape import repeat_rows
from spendprint.sources.scratch import materialize

# In order of precedence, for entries with the same pattern and day.
_ACTIONS = ("block", "allow", "remove")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:[a-zA-Z][a-zA-Z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-fA-F:.]++\]|[^/?#:\s\[\]]++)(?::\d*+)?+(?=[/?#]|\s*+$)([^?#]*+)"
)
# A percent sign that does not start an encoded letter, digit or one of "-._~" (RFC 3986, 2.3).
_PRESERVED_ESCAPE_PATTERN = r"(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_until)`` intervals in which a ``pattern`` has one ``action``.

    ``valid_until`` is null for open-ended intervals. Patterns are normalised like URLs. Entries
    without a valid pattern, a day or a known action are ignored, and an entry that repeats the
    current action is a no-op. Entries are first deduplicated to one per pattern and day, which
    bounds the size of a pattern's history however often it is listed.
    """
    rank = F.array_position(F.lit(list(_ACTIONS)), F.lower(F.trim("action")))
    pattern = evaluate_once(
        _parse_url(F.col("pattern")),
        lambda url: _format_pattern(url.labels, url.segments),
    )
    valid_entries = entries.select(
        pattern.alias("pattern"),
        F.col("day").try_cast("date").alias("day"),
        rank.alias("rank"),
    ).filter("pattern IS NOT NULL AND day IS NOT NULL AND rank > 0")
    action = F.element_at(F.lit(list(_ACTIONS)), F.min("rank").cast("int"))
    daily = valid_entries.groupBy("pattern", "day").agg(action.alias("action"))

    window = Window.partitionBy("pattern").orderBy("day")
    changes = daily.withColumn("before", F.lag("action").over(window))
    intervals = changes.filter("before IS DISTINCT FROM action").select(
        "pattern",
        "action",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_until"),
    )
    return intervals.filter("action != 'remove'")


def match_url_rules(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return each capture's ``key``, ``url`` and ``fetched_at`` with its best matching entry.

    Among entries active on the fetch date, the longest domain takes precedence, then the longest
    path. That entry's ``pattern``, ``action``, ``valid_from`` and ``valid_until`` are returned, and
    ``kept`` is false if it blocks. Hosts match case-insensitively. Paths match exactly by whole
    segments, after resolving ``.`` and ``..`` and decoding unreserved characters. Scheme, user,
    port, query and fragment are ignored. Zoned timestamps are dated in the session time zone.

    A capture without a valid URL matches nothing and is kept. One without a timestamp is matched
    against open-ended entries. Duplicate rows are preserved, and other columns are ignored.
    With an empty list every capture is kept.
    """
    intervals = F.collect_list(F.struct("action", "valid_from", "valid_until")).alias(
        "spans"
    )
    histories = materialize(
        build_validity_intervals(entries).groupBy("pattern").agg(intervals)
    )
    pattern_parts = F.split("pattern", "/")
    n_labels = F.size(F.split(pattern_parts[0], r"\."))
    n_segments = F.size(pattern_parts) - 1
    max_depths = histories.agg(F.max(n_labels), F.max(n_segments)).first()

    key_cols = ["id", "url", "fetched_at"]
    distinct = (
        captures.select(key, "url", "fetched_at")
        .toDF(*key_cols)
        .groupBy(*key_cols)
        .count()
    )
    patterns = _candidate_patterns(F.col("url"), max_depths[0] or 1, max_depths[1] or 0)
    candidates = distinct.select(
        "*", F.posexplode_outer(patterns).alias("precision", "pattern")
    )

    day = F.coalesce(
        F.col("fetched_at").try_cast("date"), F.lit("9999-12-31").cast("date")
    )
    active = F.filter(
        "spans",
        lambda interval: (interval.valid_from <= day)
        & F.coalesce(day < interval.valid_until, F.lit(True)),
    )
    joined = lookup_join(candidates, histories, ["pattern"]).withColumn(
        "span", F.get(active, 0)
    )
    rule_match = F.when(F.isnotnull("span"), F.struct("precision", "pattern", "span"))
    best_matches = joined.groupBy(*key_cols, "count").agg(
        F.max(rule_match).alias("hit")
    )
    return repeat_rows(best_matches, "count").select(
        F.col("id").alias(key),
        "url",
        "fetched_at",
        "hit.pattern",
        "hit.span.*",
        F.expr("hit.span.action IS DISTINCT FROM 'block'").alias("kept"),
    )


def _parse_url(url: Column, max_segments: int | None = None) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``, or null if it has no host.

    Segments after the first ``max_segments`` may be omitted.
    """
    host, path = (
        F.regexp_extract(url.cast("string"), _URL_PATTERN, group) for group in (1, 2)
    )
    labels = F.array_remove(F.split(F.lower(host), r"\."), "")
    raw_segments = F.split(
        _decode_unreserved(F.regexp_replace(path, r"(?<!\s)\s++$", "")), "/"
    )
    raw_segments = F.array_remove(F.array_remove(raw_segments, ""), ".")
    segments = evaluate_once(
        raw_segments, lambda x: _resolve_dot_segments(x, max_segments)
    )
    parsed_url = F.struct(labels.alias("labels"), segments.alias("segments"))
    return evaluate_once(parsed_url, lambda x: F.when(F.size(x.labels) > 0, x))


def _decode_unreserved(path: Column) -> Column:
    """Decode percent-encoded unreserved characters, which leaves the path's meaning unchanged."""
    escaped = F.replace(
        F.regexp_replace(path, _PRESERVED_ESCAPE_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.url_decode(escaped)


def _resolve_dot_segments(raw_segments: Column, max_segments: int | None) -> Column:
    """Remove each ``..`` segment along with the segment that precedes it."""
    # Segments beyond the limit are counted but not stored, keeping the time linear in path length.
    limit = F.size(raw_segments) if max_segments is None else F.lit(max_segments)

    def apply_segment(acc: Column, segment: Column) -> Column:
        depth = F.greatest(
            acc.depth + F.when(segment == "..", -1).otherwise(1), F.lit(0)
        )
        segments = F.slice(
            F.array_append(acc.segments, segment), 1, F.least(depth, limit)
        )
        return F.struct(depth.alias("depth"), segments.alias("segments"))

    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("segments")
    )
    has_parent_ref = F.array_contains(raw_segments, "..")
    return F.when(
        has_parent_ref, F.aggregate(raw_segments, initial, apply_segment).segments
    ).otherwise(raw_segments)


def _format_pattern(labels: Column, segments: Column) -> Column:
    host = F.array_join(labels, ".")
    return F.when(host.isNotNull(), F.concat_ws("/", host, segments))


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return the patterns that would match a URL, least specific first, up to the given depths."""

    def build_patterns(parsed_url: Column) -> Column:
        suffix_lengths = F.sequence(
            F.lit(1), F.least(F.size(parsed_url.labels), F.lit(max_labels))
        )
        prefix_lengths = F.sequence(
            F.lit(0), F.least(F.size(parsed_url.segments), F.lit(max_segments))
        )

        def build_domain_patterns(n_labels: Column) -> Column:
            labels = F.slice(parsed_url.labels, -n_labels, n_labels)
            return F.transform(
                prefix_lengths,
                lambda n: _format_pattern(labels, F.slice(parsed_url.segments, 1, n)),
            )

        return F.when(
            parsed_url.isNotNull(),
            F.flatten(F.transform(suffix_lengths, build_domain_patterns)),
        )

    return evaluate_once(_parse_url(url, max_segments), build_patterns)
