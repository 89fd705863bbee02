"""Trailing time-window aggregates per key: counts and exact means.

The frame of a row for key ``K`` and length ``n`` seconds holds the rows with
the same ``K`` (a null ``K`` is one group of its own) whose time, in whole
epoch seconds, lies in ``[s - n, s]`` where ``s`` is the row's second.  Rows of
the same second are peers and see each other.  A row with a null time sees
only its group's null-time rows.

Two strategies give identical results:

``"prefix"`` (default)
    Rows are first aggregated per (key, second). Every frame is then the
    difference of two running totals of the key, up to ``s`` and up to
    ``s - n - 1``, so the work is linear whatever the frame's length. A busy key
    costs one row per distinct second, not one per transaction.

``"window"``
    Spark's own ``RANGE BETWEEN n PRECEDING AND CURRENT ROW`` frames,
    partitioned by key.  Fewer shuffles, but a sliding frame re-aggregates its
    buffer, so a busy key costs rows x frame.

Means are exact: fractional values are summed as whole multiples of
``10 ** -scale``, so the result does not depend on the order of addition.  A
value with more decimals than that is an error, and a frame that holds a NaN has
the mean NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.time import epoch_seconds
from cardwatch.schema import TIME

STRATEGIES = ("prefix", "window")


@dataclass(frozen=True)
class Trailing:
    """One output column: a row count (``value`` is None) or the mean of ``value``.

    ``scale`` is the number of decimals kept when a fractional value is summed
    exactly as an integer; integral values need none.  ``delay`` shifts the
    frame into the past, to ``[s - delay - seconds, s - delay]``, e.g. to leave
    out labels that are not known yet at scoring time; ``empty_value`` is the
    mean reported for an empty frame (null by default).  A null-time row's
    frame is its group's null-time rows whatever the delay.
    """

    name: str
    seconds: int
    value: str | None = None
    scale: int = 0
    delay: int = 0
    empty_value: float | None = None

    def __post_init__(self) -> None:
        if self.seconds < 0:
            raise ValueError(f"window length must be >= 0 seconds, got {self.seconds}")
        if self.scale < 0:
            raise ValueError(f"scale must be >= 0, got {self.scale}")
        if self.delay < 0:
            raise ValueError(f"delay must be >= 0 seconds, got {self.delay}")


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType)
#: Sums of fractional values are held as so many multiples of this, and a rest.
PART = 2**32


def _whole_value(df: DataFrame, spec: Trailing) -> Column:
    """The value as a whole number of ``10 ** -scale``, held as a bigint or, if it is fractional, a double; null where it is null or NaN."""
    dtype = df.schema[spec.value].dataType
    c = F.col(spec.value)
    if isinstance(dtype, _INTEGRAL):
        return c.cast("bigint") if spec.scale == 0 else c.cast("bigint") * (10**spec.scale)
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        if spec.scale == 0 and not isinstance(dtype, T.DecimalType):
            raise ValueError(
                f"column {spec.value} is fractional; give the number of decimals to keep as scale"
            )
        scaled = c.cast("double") * F.lit(10**spec.scale)
        whole = F.round(scaled)
        # The value is the double nearest to a number with so many decimals, or it has more of them.
        exact = (whole / F.lit(10**spec.scale)).cast(dtype) == c
        problem = F.raise_error(F.concat(F.lit(f"{spec.value} has more than {spec.scale} decimals: "), c.cast("string")))
        return F.when(c.isNull() | F.isnan(c.cast("double")), F.lit(None)).when(exact, whole).otherwise(problem.cast("double"))
    raise ValueError(f"column {spec.value} of type {dtype.simpleString()} cannot be averaged")


def _integral_value(df: DataFrame, spec: Trailing) -> Column:
    """The whole value in a type that adds up exactly."""
    whole = _whole_value(df, spec)
    return whole if isinstance(df.schema[spec.value].dataType, _INTEGRAL) else whole.cast("decimal(28,0)")


def _parts(whole: str) -> tuple[Column, Column]:
    """A whole double as two bigints, the multiples of ``PART`` in it and the rest, which add up exactly and much faster than decimals."""
    w = F.when(F.abs(whole) < 1e28, F.col(whole)).otherwise(F.col(whole).cast("decimal(28,0)").cast("double"))
    high = F.floor(w / F.lit(float(PART)))
    return high, (w - high.cast("double") * F.lit(float(PART))).cast("bigint")


def _joined(high: Column, low: Column) -> Column:
    """The double nearest to a sum that was kept in two parts."""
    wide = high.cast("decimal(20,0)") * F.lit(PART).cast("decimal(10,0)") + low.cast("decimal(20,0)")
    return F.when(F.abs(high) < 2**30, (high * F.lit(PART) + low).cast("double")).otherwise(wide.cast("double"))


def _is_nan(df: DataFrame, value: str) -> Column:
    """1 where a value is NaN, else 0."""
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.isnan(value).cast("bigint"), F.lit(0).cast("bigint"))
    return F.lit(0).cast("bigint")


def _mean(total: Column, count: Column, nans: Column, scale: int, empty_value: float | None = None) -> Column:
    m = total.cast("double") / count.cast("double")
    if scale:
        m = m / F.lit(float(10**scale))
    empty = F.lit(None).cast("double") if empty_value is None else F.lit(float(empty_value))
    return F.when(nans > 0, F.lit(float("nan"))).when(count > 0, m).otherwise(empty)


def add_trailing(
    df: DataFrame,
    key: str,
    specs: Sequence[Trailing],
    *,
    time_col: str = TIME,
    strategy: str = "prefix",
) -> DataFrame:
    """Return ``df`` with one added column per spec, computed over ``key``'s trailing frames."""
    return add_trailing_many(df, [(key, specs)], time_col=time_col, strategy=strategy)


def add_trailing_many(
    df: DataFrame,
    groups: Sequence[tuple[str, Sequence[Trailing]]],
    *,
    time_col: str = TIME,
    strategy: str = "prefix",
) -> DataFrame:
    """Add trailing columns for several keys at once, e.g. customer and terminal windows.

    With the prefix strategy every key's statistics are computed from ``df``
    itself and then joined to it, one equi-join per key, so no key's work is
    repeated inside another's.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {STRATEGIES}")
    groups = [(k, list(sp)) for k, sp in groups if sp]
    if not groups:
        return df
    if strategy == "window":
        out = df
        for key, specs in groups:
            out = _add_with_range_frames(out, key, specs, time_col)
        return out
    names = [s.name for _, specs in groups for s in specs]
    out = df
    for key, specs in groups:
        stats = trailing_stats(df, key, specs, time_col=time_col)
        out = join_stats(out, key, stats, time_col=time_col)
    return out.select(*df.columns, *names)


def _add_with_range_frames(df: DataFrame, key: str, specs: Sequence[Trailing], time_col: str) -> DataFrame:
    sec = epoch_seconds(time_col)
    cols = {}
    for spec in specs:
        upper = Window.currentRow if spec.delay == 0 else -spec.delay
        w = Window.partitionBy(key).orderBy(sec).rangeBetween(-spec.seconds - spec.delay, upper)
        if spec.value is None:
            cols[spec.name] = F.count(F.lit(1)).over(w)
        else:
            v = _integral_value(df, spec)
            cols[spec.name] = _mean(
                F.sum(v).over(w), F.count(v).over(w), F.sum(_is_nan(df, spec.value)).over(w), spec.scale, spec.empty_value
            )
    return df.withColumns(cols)


# The column that tells most rows apart comes first, as Spark sorts by it without looking into the rows.
_ADDRESS = ("__sec", "__key", "__key_null", "__sec_null")


def _address(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add the (key null?, key, second null?, second) address used to join statistics back."""
    sv, kv, kn, sn = _ADDRESS
    return df.withColumns(
        {
            kn: F.col(key).isNull(),
            kv: F.coalesce(F.col(key).cast("bigint"), F.lit(0).cast("bigint")),
            sn: epoch_seconds(time_col).isNull(),
            sv: F.coalesce(epoch_seconds(time_col), F.lit(0).cast("bigint")),
        }
    )


def join_stats(df: DataFrame, key: str, stats: DataFrame, *, time_col: str = TIME, how: str = "inner") -> DataFrame:
    """Add the columns of :func:`trailing_stats` to the rows of the same key and second."""
    return _address(df, key, time_col).join(stats, list(_ADDRESS), how).drop(*_ADDRESS)


def trailing_stats(df: DataFrame, key: str, specs: Sequence[Trailing], *, time_col: str = TIME) -> DataFrame:
    """One row per (key, second) present in ``df`` with every spec's value, by running totals.

    Rows are keyed by the address columns ``__sec, __key, __key_null,
    __sec_null``; join them to rows carrying the same address.
    """
    sv, kv, kn, sn = _ADDRESS
    values = sorted({(s.value, s.scale) for s in specs if s.value is not None})
    fractional = [not isinstance(df.schema[value].dataType, _INTEGRAL) for value, _ in values]
    wholes = {f"__v{i}": _whole_value(df, Trailing("_", 0, value, scale)) for i, (value, scale) in enumerate(values)}
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, (value, _) in enumerate(values):
        aggs.append(F.count(f"__v{i}").alias(f"__c{i}"))
        if fractional[i]:
            high, low = _parts(f"__v{i}")
            aggs += [F.sum(high).alias(f"__h{i}"), F.sum(low).alias(f"__x{i}"), F.sum(_is_nan(df, value)).alias(f"__z{i}")]
        else:
            aggs.append(F.sum(f"__v{i}").alias(f"__x{i}"))
    points = _address(df, key, time_col).withColumns(wholes).groupBy(*_ADDRESS).agg(*aggs)

    # Null-time points are partitions of their own, with one row for each key.
    timeline = Window.partitionBy(kv, kn, sn).orderBy(sv)

    totals: dict[str, Column] = {}

    def total(measure: str, back: int) -> Column:
        """Running total of the key up to ``back`` seconds before the point; each is computed once, however many columns need it."""
        frame = timeline.rangeBetween(Window.unboundedPreceding, -back if back else Window.currentRow)
        totals.setdefault(f"{measure}_{back}", F.coalesce(F.sum(measure).over(frame), F.lit(0)))
        return F.col(f"{measure}_{back}")

    frames: dict[str, Column] = {}

    def framed(measure: str, spec: Trailing) -> Column:
        """The measure's total in the spec's frame."""
        name = f"{measure}_in_{spec.delay}_{spec.seconds}"
        inside = total(measure, spec.delay) - total(measure, spec.delay + spec.seconds + 1)
        frames.setdefault(name, F.when(F.col(sn), F.coalesce(F.col(measure), F.lit(0))).otherwise(inside))
        return F.col(name)

    out = []
    for spec in specs:
        if spec.value is None:
            out.append(framed("__n", spec).alias(spec.name))
        else:
            i = values.index((spec.value, spec.scale))
            added, nans = framed(f"__x{i}", spec), F.lit(0)
            if fractional[i]:
                added, nans = _joined(framed(f"__h{i}", spec), added), framed(f"__z{i}", spec)
            out.append(_mean(added, framed(f"__c{i}", spec), nans, spec.scale, spec.empty_value).alias(spec.name))
    return points.withColumns(totals).withColumns(frames).select(*_ADDRESS, *out)


def rolling_count(
    df: DataFrame,
    key: str,
    seconds: int,
    *,
    name: str = "nb_tx",
    time_col: str = TIME,
    strategy: str = "prefix",
) -> DataFrame:
    """Add the number of rows in each row's trailing frame (nulls in other columns counted)."""
    return add_trailing(df, key, [Trailing(name, seconds)], time_col=time_col, strategy=strategy)


def rolling_avg(
    df: DataFrame,
    key: str,
    value: str,
    seconds: int,
    *,
    scale: int = 0,
    name: str = "avg_value",
    time_col: str = TIME,
    strategy: str = "prefix",
) -> DataFrame:
    """Add the mean of the non-null ``value`` in each row's trailing frame; null when there is none.

    On a 0/1 label the mean is a rate.  A fractional ``value`` is averaged
    exactly at ``scale`` decimals.
    """
    return add_trailing(df, key, [Trailing(name, seconds, value, scale)], time_col=time_col, strategy=strategy)
