"""Aggregate expressions with a fixed-size aggregation buffer per group.

All support partial aggregation, so Spark reduces groups of any size before the shuffle.
Nulls are ignored. Every function takes and returns SQL strings.
"""

# Magnitudes below this are treated as floating-point noise around zero.
ZERO_TOLERANCE = 1e-9

_SIMPLE_AGG_TEMPLATES = {
    "size": "count(*)",
    "count": "count({0})",
    "sum": "coalesce(sum({0}), 0)",
    "min": "min({0})",
    "max": "max({0})",
    # Unlike avg, this shares its sum and count buffers with other statistics of the same value.
    "mean": "try_divide(sum(double({0})), count({0}))",
}
MERGEABLE_STATS = (*_SIMPLE_AGG_TEMPLATES, "var", "std", "skew", "kurt")


def build_statistic_sql(
    name: str, value: str, std_tolerance: float = ZERO_TOLERANCE, bias: bool = False
) -> str:
    """Build the SQL expression for the named statistic of ``value``.

    An empty sum is 0. ``var`` and ``std`` are sample statistics and require two values. ``skew``
    requires three and ``kurt`` (excess kurtosis) four; both are bias-corrected unless ``bias`` is
    set, and are 0 if the values are constant or their standard deviation is at most
    ``std_tolerance``.
    """
    if name in _SIMPLE_AGG_TEMPLATES:
        return _SIMPLE_AGG_TEMPLATES[name].format(value)

    # Force zero variance for constant values, since merging partial moments adds rounding error.
    variance = f"(var_samp({value}) * double(min({value}) < max({value})))"
    if name == "var":
        return variance
    if name == "std":
        return f"sqrt{variance}"

    n = f"double(count({value}))"
    if name == "skew":
        min_count, biased = 3, f"skewness({value})"
        corrected = f"{biased} * sqrt({n} * ({n} - 1D)) / ({n} - 2D)"
    elif name == "kurt":
        min_count, biased = 4, f"kurtosis({value})"
        corrected = (
            f"(({n} + 1D) * {biased} + 6D) * ({n} - 1D) / (({n} - 2D) * ({n} - 3D))"
        )
    else:
        raise ValueError(f"unknown statistic {name!r}")
    return (
        f"CASE WHEN {n} < {min_count}D THEN NULL WHEN {variance} <= {std_tolerance**2!r}D THEN 0D "
        f"ELSE {build_snap_to_zero_sql(biased if bias else corrected)} END"
    )


def build_flag_statistic_sql(name: str, condition: str) -> str:
    """Build SQL for the ``sum``, ``mean`` or sample ``std`` of a condition's 0/1 indicator.

    All three derive from the match count and the row count, so only one value per condition is
    shuffled. A null condition counts as 0.
    """
    match_count = f"count_if({condition})"
    return {
        "sum": match_count,
        "mean": f"{match_count} / count(*)",
        "std": f"sqrt(try_divide({match_count} / count(*) * (count(*) - {match_count}), count(*) - 1))",
    }[name]


def build_snap_to_zero_sql(value: str) -> str:
    """Build SQL that replaces values within rounding error of zero with exactly 0."""
    return f"if(abs({value}) < {ZERO_TOLERANCE!r}D, 0D, {value})"


def build_bitmask_distinct_count_sql(value: str, span: int) -> str:
    """Build SQL for the exact distinct count of integers within ``span`` consecutive values.

    These integers are unique modulo the bitmask size, so each sets its own bit in a few 64-bit words.
    """
    num_words = -(-span // 64)
    bit_index = f"int(pmod(bigint({value}), {64 * num_words}))"
    bit_counts = [
        f"bit_count(bit_or(if(shiftright({bit_index}, 6) = {word}, shiftleft(1L, {bit_index} & 63), 0L)))"
        for word in range(num_words)
    ]
    return f"bigint({' + '.join(bit_counts)})"
