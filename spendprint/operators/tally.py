"""Declarative grouped aggregations that can be batched to share a scan."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendprint.functions.naming import quoted
from spendprint.operators.aggregate import Spec, aggregate, output_names
from spendprint.operators.joins import union_with_source
from spendprint.operators.skew import Groups

# Above this many statistics, codegen overhead outweighs the cost of another scan.
_STATISTICS_PER_PASS = 140
# A tally this large justifies its own pass, which also lets other tables reuse its generated code.
_LARGE_TALLY = 64


@dataclass(frozen=True, eq=False)
class Tally:
    """A set of aggregations over the named column expressions in ``values``.

    ``spec``, ``formulas`` and ``spans`` are passed to `aggregate`; formulas reference values as
    ``{name}``. ``by`` optionally names a boolean value that splits each group in two. ``needs``
    lists the lookups the caller must apply to the rows first.
    """

    values: Mapping[str, Column]
    spec: Spec = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)
    spans: Mapping[str, int | None] = field(default_factory=dict)
    by: str | None = None
    needs: Collection[str] = ()

    @property
    def columns(self) -> list[str]:
        """The output column names of the statistics, in order."""
        return [*output_names(self.spec), *self.formulas]

    def only(self, columns: Collection[str]) -> "Tally":
        """Return a copy that computes only the given output columns."""
        spec = {
            x: [s for s in stats if f"{x}_{s}" in columns]
            for x, stats in self.spec.items()
        }
        formulas = {
            name: formula for name, formula in self.formulas.items() if name in columns
        }
        return replace(self, spec=spec, formulas=formulas)

    def of(self, groups: Groups) -> DataFrame:
        """Compute the statistics, grouped by the group keys and ``by`` if set."""
        names = {name: quoted(name) for name in self.values}
        return aggregate(
            groups.rows.withColumns(
                {x: v for x, v in self.values.items() if x not in groups.keys}
            ),
            [*groups.keys, *filter(None, [self.by])],
            self.spec,
            spans=self.spans,
            like=groups,
            formulas={
                name: formula.format(**names) for name, formula in self.formulas.items()
            },
        )


def batch_tallies(tallies: Sequence[Tally]) -> list[list[Tally]]:
    """Group tallies into batches that can each be computed efficiently in one pass."""
    batches = [[tally] for tally in tallies if len(tally.columns) >= _LARGE_TALLY]
    remaining_capacity = 0
    for tally in (t for t in tallies if len(t.columns) < _LARGE_TALLY):
        num_stats = len(tally.columns) * len(_split_values(tally))
        if num_stats >= remaining_capacity:
            batches.append([])
            remaining_capacity = _STATISTICS_PER_PASS
        batches[-1].append(tally)
        remaining_capacity -= num_stats
    return batches


def compute_tallies(groups: Groups, tallies: Sequence[Tally]) -> list[DataFrame]:
    """Compute `Tally.of` for each tally from a single materialized aggregation."""
    values, spec, formulas, spans = {}, {}, {}, {}
    for index, tally in enumerate(tallies):
        for split in _split_values(tally):
            prefix = f"_{index}_{split}_"
            mask = F.lit(True) if split is None else tally.values[tally.by] == split
            renamed = {name: f"{{{prefix}{name}}}" for name in tally.values}
            values |= {
                prefix + name: F.when(mask, value)
                for name, value in tally.values.items()
            }
            spec |= {prefix + name: stats for name, stats in tally.spec.items()}
            spans |= {prefix + name: span for name, span in tally.spans.items()}
            formulas |= {
                prefix + name: x.format(**renamed) for name, x in tally.formulas.items()
            }
            if split is not None:
                formulas[f"{prefix}rows"] = f"count({renamed[tally.by]})"
    combined_df = groups.materialize(Tally(values, spec, formulas, spans).of(groups))

    def select_split(index: int, tally: Tally, split: bool | None) -> DataFrame:
        prefix = f"_{index}_{split}_"
        select_exprs = (
            f"{quoted(prefix + name)} AS {quoted(name)}" for name in tally.columns
        )
        split_df = (
            combined_df if split is None else combined_df.filter(f"{prefix}rows > 0")
        )
        return split_df.selectExpr(*map(quoted, groups.keys), *select_exprs)

    return [
        (
            union_with_source(
                {
                    split: select_split(index, tally, split)
                    for split in _split_values(tally)
                },
                tally.by,
            )
            if tally.by
            else select_split(index, tally, None)
        )
        for index, tally in enumerate(tallies)
    ]


def _split_values(tally: Tally) -> list[bool | None]:
    return [True, False] if tally.by else [None]
