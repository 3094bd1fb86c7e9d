"""Column expressions shared by the operators. All are built-in Spark SQL expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for transaction times, tried in this order. A bare date means midnight.
TIMESTAMP_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd.MM.yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd",
)

# Shapes of the layouts above; a value must match one fully before it is parsed, so that a
# lenient parser never reads a partial value.
_TIMESTAMP_SHAPES: tuple[str, ...] = (
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$",
    r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$",
    r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$",
    r"^\d{4}-\d{2}-\d{2}$",
)


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(v: float) -> str:
    """A double constant as SQL text that parses back to the same value."""
    v = float(v)
    if math.isnan(v):
        return "double('NaN')"
    if math.isinf(v):
        return "double('Infinity')" if v > 0 else "double('-Infinity')"
    return f"({v!r}D)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so that NaN is 'missing' as in the card data."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_positive_amount(c: str | Column) -> Column:
    """True only for amounts above zero; zero, negative, NaN and NULL all fail."""
    c = col_of(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def finite_or_zero(c: str | Column) -> Column:
    """The double value when finite, else 0.0 (NULL, NaN, +inf and -inf become 0)."""
    c = col_of(c).cast("double")
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c).otherwise(
        F.lit(0.0)
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with every non-finite result (division by zero, NULL) replaced by 0."""
    return finite_or_zero(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end (23:00 to 01:00 the next day gives 0)."""
    return F.extract(F.lit("DAY"), col_of(end) - col_of(start)).cast("bigint")


def hour_of(ts: str | Column) -> Column:
    return F.hour(col_of(ts)).cast("int")


def weekday_of(ts: str | Column) -> Column:
    """Weekday of a wall-clock timestamp, Monday 0 .. Sunday 6."""
    return F.weekday(F.to_date(col_of(ts))).cast("int")


def time_of_micros(micros: Column) -> Column:
    """The wall-clock time so many microseconds after 1970 began, whatever the session's zone."""
    seconds = micros.cast("decimal(18,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=seconds.cast("decimal(18,6)"))


def time_of_nanos(nanos: Column) -> Column:
    """The same for nanoseconds; digits below a microsecond are dropped."""
    return time_of_micros(F.call_function("div", nanos, F.lit(1000).cast("bigint"))
                          - (nanos % 1000 < 0).cast("bigint"))


def _parse_named(text: Column, layout: str) -> Column:
    """Text parsed as UTC, so that no time falls into the gap of a zone's clock change."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{layout} xx"))
    return time_of_micros(F.unix_micros(parsed))


def parse_timestamp_text(c: str | Column, formats: Iterable[str] = TIMESTAMP_FORMATS) -> Column:
    """Trimmed text parsed as wall-clock time by the first matching layout, else NULL.

    Impossible dates (2024-02-30) and text that fits no layout give NULL. Besides the usual layouts,
    any pattern of Spark's without a time zone may be named.
    """
    text = F.trim(col_of(c))
    shapes = dict(zip(TIMESTAMP_FORMATS, _TIMESTAMP_SHAPES))
    out = None
    for fmt in formats:
        shape = shapes.get(fmt)
        if shape is None:
            parsed = _parse_named(text, fmt)
        else:
            # Put in ISO order and cast, so that no session zone shifts the wall-clock time.
            iso = F.regexp_replace(text, r"^(\d{2})\.(\d{2})\.(\d{4})", "$3-$2-$1")
            iso = F.regexp_replace(iso, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$1-$2")
            parsed = F.when(text.rlike(shape), iso.try_cast("timestamp_ntz"))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def mcc_code(c: str | Column) -> Column:
    """A merchant category code as int, from int, double or text ('5541', ' 5541', '5541.0').

    Empty, non-numeric and fractional values give NULL.
    """
    text = F.trim(col_of(c).cast("string"))
    # A cast alone also takes suffixes and hexadecimal text such as 5541d for numbers.
    d = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2.0**31)) & (F.floor(d) == d)
    return F.when(whole, d.cast("int"))


def tag_by_codes(value: str | Column, groups: Mapping[str, Iterable]) -> Column:
    """Name of the first group whose code list holds the value, else NULL."""
    value = col_of(value)
    out = None
    for name, codes in groups.items():
        codes = list(codes) if not isinstance(codes, str) else [codes]
        cond = value.isin(codes)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """x * 10^places rounded half-to-even, divided back: 0.125 -> 0.12, 1.015 -> 1.01."""
    scale = 10.0**places
    return (F.bround(col_of(c) * F.lit(scale), 0) / F.lit(scale)).cast("double")


def decimal_text(c: str | Column, places: int) -> Column:
    """A double as text with a fixed number of decimals, rounded half-to-even on its binary
    value, without grouping separators."""
    return F.regexp_replace(F.format_number(col_of(c), places), ",", "")
