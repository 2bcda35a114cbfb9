"""Rule-based document filtering as a short-circuit cascade, using only native Spark expressions.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. Each
rule's cost and rejection count are measured on a sample, and the rule with the most rejections per
unit of cost runs first. Rule order affects runtime and the reported rule, never which rows pass.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    normalize_whitespace,
    sanitized_text,
    with_struct_fields,
    split_words,
)
from spendprint.sources.scratch import materialized

_WINDOW_WORDS = 3
# Timing differences below this are indistinguishable from job overhead.
_MIN_SECONDS = 0.005


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return evaluate_once(
        values, lambda each: F.size(each) - F.size(F.array_distinct(each))
    )


def _find_adjacent_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the values and return all matching adjacent pairs as one flat array."""

    def collect_pairs(sorted_values: Column) -> Column:
        def pair_if_match(left: Column, right: Column) -> Column:
            return F.when(is_match(left, right), F.array(left, right))

        next_values = F.slice(sorted_values, 2, F.size(sorted_values))
        return F.flatten(
            F.array_compact(F.zip_with(sorted_values, next_values, pair_if_match))
        )

    # Sorting makes duplicates adjacent, which avoids a quadratic search.
    return evaluate_once(F.sort_array(values), collect_pairs)


def _count_words_in_repeated_ngrams(each: Column) -> Column:
    def get_ngram(start: Column) -> list[Column]:
        return [each[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def has_same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), 32) == 0

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        content = F.concat_ws(" ", *get_ngram(start))
        return F.struct(
            F.shiftright(packed, 32), content.alias("content"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*(ngram.start + offset for offset in range(_WINDOW_WORDS)))

    # Integers sort much faster than strings, so compare content only for n-grams that share a hash.
    first_words = F.slice(
        each, 1, F.greatest(F.size(each) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _find_adjacent_duplicates(
        F.transform(first_words, pack_hash_and_start), has_same_hash
    )
    candidate_ngrams = F.transform(F.array_distinct(candidates), unpack_ngram)
    duplicates = _find_adjacent_duplicates(
        candidate_ngrams, lambda a, b: a.content == b.content
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    # Words are delimited by ASCII whitespace.
    "n_words": lambda text: F.size(split_words(text)),
    # Code points in words.
    "word_chars": lambda text: F.length(
        F.replace(normalize_whitespace(text), F.lit(" "))
    ),
    "n_symbols": lambda text: _count_matching_chars(text, "[#*$%&|<>]"),
    "n_capitals": lambda text: _count_matching_chars(text, r"\p{Lu}"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    # Words covered by any repeated trigram, including its first occurrence.
    "n_repeat_words": lambda text: evaluate_once(
        split_words(text), _count_words_in_repeated_ngrams
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``measure`` is below ``least`` or above ``most``.

    If ``per`` is set, the bounds are percentages of that metric. A value equal to a bound passes.
    """

    name: str
    measure: str
    least: int | None = None
    most: int | None = None
    per: str | None = None

    def is_broken(self, get_metric: Callable[[str], Column]) -> Column:
        """Build the rule's violation predicate, using ``get_metric`` to resolve metrics by name."""
        value, unit = get_metric(self.measure), F.lit(1)
        if self.per:
            value, unit = 100 * value, get_metric(self.per)

        def is_out_of_bounds(ratio: Column) -> Column:
            below_min = (
                F.lit(False)
                if self.least is None
                else ratio.value < self.least * ratio.unit
            )
            return (
                below_min
                if self.most is None
                else below_min | (ratio.value > self.most * ratio.unit)
            )

        return evaluate_once(
            F.struct(value.alias("value"), unit.alias("unit")), is_out_of_bounds
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "n_repeat_words", most=50, per="n_words"),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("symbol_heavy", "n_symbols", most=10, per="word_chars"),
    QualityRule("shouting", "n_capitals", most=50, per="word_chars"),
    QualityRule("repeated_lines", "n_dup_lines", most=80, per="n_lines"),
    QualityRule("odd_word_length", "word_chars", least=200, most=2000, per="n_words"),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    sample_rows: int = 1_000,
) -> list[QualityRule]:
    """Order rules by rejections per unit of cost on a uniform sample of about ``sample_rows``."""
    if len(rules) < 2:
        return list(rules)
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts = (
        docs.select("text")
        .sample(fraction=fraction, seed=0)
        .select(sanitized_text().alias("text"))
    )
    predicates = [
        rule.is_broken(lambda name: _compute_metric(name, F.col("text")))
        for rule in rules
    ]
    with materialized(texts.repartition(1)) as sample:

        def time_predicate(predicate: Column) -> float:
            writer = sample.select(predicate).write.format("noop").mode("append")
            start = time.perf_counter()
            writer.save()
            return time.perf_counter() - start

        # Run this first as a warm-up, so that rule timings exclude code compilation.
        outcome_counts = Counter(map(tuple, sample.select(*predicates).collect()))
        overhead = time_predicate(F.col("text") == "")
        costs = [
            max(time_predicate(predicate) - overhead, _MIN_SECONDS)
            for predicate in predicates
        ]
    return [rules[i] for i in rank_by_rejections_per_cost(outcome_counts, costs)]


def rank_by_rejections_per_cost(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Rank rule indices greedily, given rule costs and document counts per failure combination.

    A rule's rejections include only documents that pass all earlier rules. Ties are broken by lower
    cost, then by lower index.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections = {
            rule: sum(n for failed, n in outcome_counts.items() if failed[rule])
            for rule in remaining
        }
        best = min(
            (-rejections[rule] / costs[rule], costs[rule], rule) for rule in remaining
        )[-1]
        order.append(best)
        remaining.remove(best)
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if not failed[best]
        }
    return order


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], output_metrics: Sequence[str] = ()
) -> DataFrame:
    """Add ``failed_rule``, the name of the first rule each text fails, or null if all pass.

    The `TEXT_METRICS` named in ``output_metrics`` are also added, computed exactly once per row.
    Existing columns with those names are replaced. All metrics are 0 for null or empty text. Rows
    are evaluated independently on their full text, so duplicates are kept and there is no shuffle.
    """

    def evaluate_rules(text: Column) -> Column:
        def with_failed_rule(metrics: Column) -> Column:
            def get_metric(name: str) -> Column:
                return (
                    metrics[name]
                    if name in output_metrics
                    else _compute_metric(name, text)
                )

            failures = [F.when(rule.is_broken(get_metric), rule.name) for rule in rules]
            # `coalesce` short-circuits at the first non-null argument.
            failed_rule = F.coalesce(*failures, F.lit(None).cast("string"))
            return metrics.withField("failed_rule", failed_rule)

        return evaluate_once(
            F.struct(
                *(_compute_metric(name, text).alias(name) for name in output_metrics)
            ),
            with_failed_rule,
        )

    return with_struct_fields(
        docs,
        evaluate_once(sanitized_text(), evaluate_rules),
        [*output_metrics, "failed_rule"],
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged, using a rule order tuned to the data."""
    packed = docs.select("text", F.struct("*").alias("row"))
    evaluated = apply_cascade(packed, order_rules(docs, rules))
    return evaluated.filter(F.isnull("failed_rule")).select("row.*")


def _compute_metric(name: str, text: Column) -> Column:
    return TEXT_METRICS[name](text).cast("bigint")
