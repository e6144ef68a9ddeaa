from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from reelstar.schemas import Column as ColumnSpec

# Text forms accepted for each declared type.  Integers are an optional minus
# sign and ASCII digits; dates are exactly yyyy-MM-dd; decimals allow a sign,
# a fraction and an exponent.
INT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters removed from a gross income before it is read as a number.
MONEY_NOISE = "[$,]"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def date_key(d: Column) -> Column:
    """Date as the eight-digit integer yyyymmdd (2018-12-31 -> 20181231)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def bucket(x: Column, width: int) -> Column:
    """Lower edge of the fixed-width bucket holding ``x``: floor(x / width) * width."""
    return (F.floor(x / F.lit(width)) * F.lit(width)).cast("int")


def parse_money(text: Column) -> Column:
    """Dollar amount of a gross income text as decimal(18,2), NULL if it is not one.

    Every '$' and ',' is removed and white space trimmed; what is left must be
    a signed decimal number (exponent allowed) that fits decimal(18,2) after
    rounding half away from zero.  Other currency markers give NULL.
    """
    cleaned = trimmed(F.regexp_replace(text, MONEY_NOISE, ""))
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("decimal(18,2)"))


def mean(x: Column) -> Column:
    """Exact mean of the non-NULL values as a double: exact sum divided by count.

    Spark's ``avg`` of a decimal rounds its intermediate result; dividing the
    exact sum keeps averages identical however the rows are partitioned.
    """
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def mean_of_sums(total: Column, count: Column) -> Column:
    """Mean from partial sums and counts (for pre-aggregated inputs)."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def text_to_type(raw: Column, spec: ColumnSpec) -> Column:
    """Typed value of a raw text field, NULL where the text does not fit the type."""
    t = spec.spark_type
    if isinstance(t, T.StringType):
        return raw
    if isinstance(t, T.IntegerType):
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    if isinstance(t, T.DateType):
        return F.when(
            raw.rlike(DATE_PATTERN) & (F.substring(raw, 1, 4) != F.lit("0000")),
            F.try_to_date(raw, "yyyy-MM-dd"),
        )
    if isinstance(t, T.DecimalType):
        return F.when(trimmed(raw).rlike(DECIMAL_PATTERN), trimmed(raw).try_cast(t))
    raise ValueError(f"no text conversion for {spec.type}")


def fits_declared(value: Column, typed: Column, spec: ColumnSpec) -> Column:
    """True where a value fits its declared type and length (NULL always fits).

    ``value`` is the delivered value and ``typed`` the value converted to the
    declared type; a non-NULL value whose conversion is NULL breaks the type.
    """
    ok = value.isNull() | typed.isNotNull()
    if spec.length is not None:
        ok = ok & (value.isNull() | (F.length(typed) <= spec.length))
    return ok


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    s = s.rstrip(" ").casefold()
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return s


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Comparison key ignoring trailing spaces, case (full folding) and accents."""
    return names.map(_fold)
