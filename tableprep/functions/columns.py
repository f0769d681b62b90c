"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the bookkeeping column that stores a row's outlier flag.
OUTLIER_FLAG = "is_outlier"

# A text that reads as a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def quoted(name: str) -> str:
    """A name as SQL reads it, whatever it holds."""
    return "`" + name.replace("`", "``") + "`"


def q(name: str) -> Column:
    """Column by exact name, safe for dots, spaces and backticks."""
    return F.col(quoted(name))


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def type_name(dt: T.DataType) -> str:
    """Spark's short type name, as ``df.dtypes`` shows it."""
    return dt.simpleString()


def data_columns(df: DataFrame, keep_flag: bool = False) -> list[str]:
    """Columns holding data, leaving out the bookkeeping outlier flag."""
    return [c for c in df.columns if keep_flag or c != OUTLIER_FLAG]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name != OUTLIER_FLAG]



def as_value_double(c: Column) -> Column:
    """A numeric value as double, with NaN turned into null (for ranks)."""
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def text_number(c: Column) -> Column:
    """The double a text reads as after trimming, or null if it is no number."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_NUMBER_RE), t.cast("double"))


def percent_text(part: Column, whole: Column) -> Column:
    """``100*part/whole`` as text with exactly four decimals, half up.

    Computed in exact decimal integer arithmetic so that ties round up as
    the text promises (no binary floating point on the way); null when
    ``whole`` is 0.
    """
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    num = p * F.lit(2000000) + w
    den = w * F.lit(2)
    # exact integer quotient: subtract the remainder before dividing
    units = ((num - num % den) / den).cast("long")
    text = F.format_string("%d.%04d", (units / 10000).cast("long"), units % 10000)
    return F.when(whole > 0, text)



def json_ready(df: DataFrame) -> DataFrame:
    """Replace timestamps by ISO text ('T' separator, fraction only if set).

    Spark's JSON writer always prints a fixed fraction; the cast to string
    drops a zero fraction and trailing zeros, which is what readers expect.
    """
    cols = []
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.regexp_replace(c.cast("string"), " ", "T")
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Largest side (in rows) that joins broadcast; larger sides shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join with ``small`` broadcast only when its row count is checked to be
    at most ``max_rows``; otherwise a shuffle join (adaptive execution still
    splits skewed partitions)."""
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
