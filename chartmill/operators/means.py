"""Exact, order-independent means of doubles, based on the decimal representation of each finite value.

Floating-point sums depend on row order, and no decimal type covers the range of a double. Each value is therefore
split into six-digit groups, which are summed as integers per order of magnitude. The few subtotals per key are then
combined by long addition and division in base one million. This supports up to two trillion values per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE = 10**6
_DIGIT_GROUPS = 4


def aggregate_digit_subtotals(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the digit-group sums of non-null `value_col` values, plus `extra_aggs`, per key and order of magnitude.

    This is a single aggregation, so `df` may be a streaming DataFrame. Pass the result to `with_rounded_mean`.
    """
    # Fast path: values with up to six decimal places, which is nearly all of them, skip string formatting.
    millionths_sql = f"if(abs({value_col}) < 1e9 AND rint({value_col} * 1e6) / 1e6 = {value_col}, bigint(rint({value_col} * 1e6)), NULL)"
    format_exprs = [
        f"format_string('%.{precision}e', abs({value_col}))"
        for precision in (14, 15, 16)
    ]
    round_trip_cases = " ".join(
        f"WHEN double({expr}) = abs({value_col}) THEN {expr}" for expr in format_exprs
    )
    digits_sql = "concat(repeat('0', 5 - pmod(_power, 6)), replace(substring_index(_text, 'e', 1), '.'))"
    decomposed = (
        df.selectExpr(
            "*",
            f"{millionths_sql} AS _millionths",
            f"abs({value_col}) < double('inf') AS _is_finite",
        )
        .selectExpr(
            "*",
            f"CASE WHEN _millionths IS NOT NULL OR NOT _is_finite THEN NULL {round_trip_cases} END AS _text",
        )
        .selectExpr("*", "int(substring_index(_text, 'e', -1)) AS _power")
        .selectExpr("*", f"rpad({digits_sql}, {6 * _DIGIT_GROUPS}, '0') AS _digits")
    )
    sum_exprs = (
        f"sum(coalesce(_millionths div {_BASE**group_index} % {_BASE}, "
        f"bigint(signum({value_col}) * int(substr(_digits, {-6 * (group_index + 1)}, 6))), 0))"
        for group_index in range(_DIGIT_GROUPS)
    )
    return decomposed.groupBy(
        *keys,
        F.expr(f"coalesce(int(floor(_power / 6)) - {_DIGIT_GROUPS - 1}, -1) AS _place"),
    ).agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS _sums"),
        F.expr(f"count({value_col}) AS _values"),
        F.expr(f"sum(if(_is_finite, NULL, {value_col})) AS _not_finite"),
        *extra_aggs,
    )


def with_rounded_mean(
    subtotals: DataFrame, keys: Sequence[str], output_col: str, *extra_aggs: Column
) -> DataFrame:
    """Combine each key's subtotals into `extra_aggs` and a mean rounded to two decimals, half away from zero."""
    totals = subtotals.groupBy(*keys).agg(
        F.expr("collect_list(struct(_place AS place, _sums AS sums)) AS _terms"),
        F.expr(
            f"sequence(least(min(_place), -1), greatest(max(_place) + {_DIGIT_GROUPS + 2}, 0)) AS _places"
        ),
        F.expr("sum(_values) AS _values"),
        F.expr("sum(_not_finite) AS _not_finite"),
        *extra_aggs,
    )
    result_cols = [name for name in totals.columns if not name.startswith("_")]
    for step in _LONG_ARITHMETIC_STEPS:
        # Wrap each step in a generator so it is evaluated once, not again in every lambda that references it.
        totals = totals.selectExpr("*", f"inline(array(struct({step})))")
    return totals.selectExpr(
        *result_cols,
        f"coalesce(_not_finite, _sign * double(_hundredths || 'e-2') + 0d) AS {output_col}",
    )


def _build_carry_sql(sum_sql: str) -> str:
    return f"({sum_sql} - pmod({sum_sql}, {_BASE})) div {_BASE}"


# The steps compute, in order: the sum at each place, least significant first; its sign; its magnitude plus
# 0.005 per value for rounding; the digit groups after carry propagation, most significant first; and their
# quotient by the value count, truncated to hundredths.
_LONG_ARITHMETIC_STEPS = (
    """transform(_places, place ->
        aggregate(_terms, 0L, (total, term) -> total + coalesce(get(term.sums, place - term.place), 0))) AS _sum""",
    f"if(aggregate(_sum, 0L, (carry, own) -> {_build_carry_sql('carry + own')}) < 0, -1, 1) AS _sign",
    "zip_with(_sum, _places, (own, place) -> _sign * own + if(place = -1, 5000 * _values, 0)) AS _size",
    f"""aggregate(_size, struct(0L AS carry, CAST(array() AS array<bigint>) AS groups), (done, own) -> struct(
        {_build_carry_sql('done.carry + own')} AS carry, array_prepend(done.groups, pmod(done.carry + own, {_BASE})) AS groups
    )).groups AS _groups""",
    f"""aggregate(slice(_groups, 1, array_max(_places) + 2), struct(0L AS rest, '' AS text), (done, own) -> struct(
        (done.rest * {_BASE} + own) % nullif(_values, 0) AS rest,
        done.text || lpad(string((done.rest * {_BASE} + own) div nullif(_values, 0)), 6, '0') AS text
    ), done -> left(done.text, length(done.text) - 4)) AS _hundredths""",
)
