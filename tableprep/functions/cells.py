"""Column expressions for comma-separated text: splitting a line into cells
and deciding which type a cell text reads as.

Everything here is a built-in Spark expression (Java regular expressions,
higher-order array functions, ``try_cast``) so parsing stays inside
whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell of a line: it starts at the line start or right after a comma
# (a lookbehind, so an empty first cell does not swallow the comma after
# it) and is made of runs of characters other than comma and quote, or of
# quoted segments (a doubled quote inside a quoted cell is two segments).
# Possessive quantifiers keep the matcher linear on very long cells.
CELL_RE = r'(?<=^|,)((?:[^,"]++|"[^"]*+")*+)'

INT_RE = r"^[+-]?[0-9]+$"
FLOAT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_RE = r"^[+-]?(NaN|Infinity)$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_RE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"

NUMERIC_TYPES = ("int", "bigint", "decimal", "double")
MAX_DECIMAL_DIGITS = 38
# Date part given to cells that hold a bare time of day.
TIME_ONLY_DATE = "1970-01-01"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def has_unclosed_quote(text: Column) -> Column:
    return quote_count(text) % 2 == 1


def raw_cells(text: Column) -> Column:
    """array<string> of a line's cells as written (quotes and blanks kept)."""
    return F.when(text.contains('"'), F.regexp_extract_all(text, F.lit(CELL_RE), 1)).otherwise(F.split(text, ",", -1))


def _unquoted_cell(raw: Column) -> Column:
    return F.nullif(F.trim(raw), F.lit(""))


def clean_cell(raw: Column) -> Column:
    """Trim; a quoted cell loses its quotes (a doubled quote inside becomes
    one) and is trimmed again; an empty result is null."""
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    body = F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"')
    return F.when(raw.contains('"'), _unquoted_cell(F.when(quoted, body).otherwise(t))).otherwise(_unquoted_cell(raw))


def split_cells(text: Column) -> Column:
    """array<string> of the cleaned cells of a line (quotes honoured).

    Used where a record is needed as an array; the long cell table cleans
    cells after exploding them instead, where the cleaning is compiled code
    rather than an interpreted lambda.  Most lines have no quotes, which takes
    far less work, and many have neither blanks nor empty cells to clean.
    """
    unclean = text.contains(" ") | text.contains(",,") | text.startswith(",") | text.endswith(",") | (text == "")
    return (F.when(text.contains('"'), F.transform(F.regexp_extract_all(text, F.lit(CELL_RE), 1), clean_cell))
            .when(unclean, F.transform(F.split(text, ",", -1), _unquoted_cell)).otherwise(F.split(text, ",", -1)))


def digits(cell: Column) -> Column:
    """Number of digits of an integer text, sign and leading zeros left out."""
    return F.greatest(F.length(F.ltrim(cell, F.lit("+-0"))), F.lit(1))


def _reads_as(cell: Column, pattern: str, shortest: int, longest: int) -> Column:
    """Whether a cell fits a pattern for texts of such lengths; the length, which
    is quick to tell, is looked at first.  A pattern's end may be followed by a
    line end of up to two characters."""
    return F.length(cell).between(shortest, longest + 2) & cell.rlike(pattern)


def type_flags(cell: Column) -> dict[str, Column]:
    """Per inferred type, a boolean: does this cell text read as it."""
    is_int = cell.rlike(INT_RE)
    int32 = is_int & cell.try_cast("int").isNotNull()
    int64 = is_int & cell.try_cast("bigint").isNotNull()
    dec = is_int & (digits(cell) <= MAX_DECIMAL_DIGITS)
    dbl = cell.rlike(FLOAT_RE) | _reads_as(cell, SPECIAL_FLOAT_RE, 3, 9)
    boolean = F.lower(cell).isin("true", "false")
    date = _reads_as(cell, DATE_RE, 10, 10) & cell.try_cast("date").isNotNull()
    ts_full = _reads_as(cell, TIMESTAMP_RE, 19, 19) & cell.try_cast("timestamp_ntz").isNotNull()
    time_only = _reads_as(cell, TIME_RE, 8, 8) & F.concat(F.lit(TIME_ONLY_DATE + " "), cell).try_cast("timestamp_ntz").isNotNull()
    return {"int": int32, "bigint": int64, "decimal": dec, "double": dbl, "boolean": boolean,
            "date": date, "timestamp": ts_full | time_only | date}


def type_bits(cell: Column, names: tuple[str, ...]) -> Column:
    """The flags of :func:`type_flags` as one number, bit i for ``names[i]``; null for a null.

    A text that reads as a number reads as nothing else, so most cells are
    told by one or two patterns.
    """
    flags = type_flags(cell)

    def bits(*of: str) -> Column:
        return F.lit(sum(1 << names.index(n) for n in of))

    dated = F.when(flags["date"], bits("date", "timestamp")).when(flags["timestamp"], bits("timestamp")).otherwise(bits())
    special = _reads_as(cell, SPECIAL_FLOAT_RE, 3, 9)
    return (F.when(cell.isNull(), F.lit(None).cast("int"))
            .when(cell.rlike(INT_RE), F.when(cell.try_cast("int").isNotNull(), bits("int", "bigint", "decimal", "double"))
                  .when(cell.try_cast("bigint").isNotNull(), bits("bigint", "decimal", "double"))
                  .when(digits(cell) <= MAX_DECIMAL_DIGITS, bits("decimal", "double")).otherwise(bits("double")))
            .when(cell.rlike(FLOAT_RE) | special, bits("double"))
            .when(flags["boolean"], bits("boolean"))
            .when(F.length(cell).between(8, 21), dated).otherwise(bits()))


def type_reads(cell: Column, type_name: Column) -> Column:
    """Whether a cell reads as the given inferred type name (for header votes)."""
    flags = type_flags(cell)
    prec = F.regexp_extract(type_name, r"^decimal\((\d+),0\)$", 1)
    dec_ok = flags["decimal"] & (digits(cell) <= prec.cast("int"))
    return (F.when(type_name == "int", flags["int"])
            .when(type_name == "bigint", flags["bigint"])
            .when(type_name.startswith("decimal"), dec_ok)
            .when(type_name == "double", flags["double"])
            .when(type_name == "boolean", flags["boolean"])
            .when(type_name == "date", flags["date"])
            .when(type_name == "timestamp", flags["timestamp"])
            .otherwise(F.lit(True)))


TYPED_PARTS = {"i64": "bigint", "dec": "decimal(38,0)", "f64": "double", "bool": "boolean", "date": "date",
               "ts": "timestamp_ntz", "str": "string"}


def typed_cell(cell: Column, type_name: Column) -> Column:
    """The cell cast to its column's inferred type, as a struct with one
    field per storage type (only the field of the column's type is set)."""
    ts = F.when(cell.rlike(TIME_RE), F.concat(F.lit(TIME_ONLY_DATE + " "), cell)).otherwise(cell)

    def only(part: str | None = None, value: Column | None = None) -> Column:
        return F.struct(*[(value if name == part else F.lit(None).cast(kind)).alias(name) for name, kind in TYPED_PARTS.items()])

    # one field is worked out for each cell, not all seven
    return (F.when(cell.isNull(), only())
            .when(type_name == "double", only("f64", cell.try_cast("double")))
            .when(type_name.isin("int", "bigint"), only("i64", cell.try_cast("bigint")))
            .when(type_name == "string", only("str", cell))
            .when(type_name == "date", only("date", cell.try_cast("date")))
            .when(type_name == "timestamp", only("ts", ts.try_cast("timestamp_ntz")))
            .when(type_name == "boolean", only("bool", F.lower(cell) == "true"))
            .when(type_name.startswith("decimal"), only("dec", cell.try_cast("decimal(38,0)")))
            .otherwise(only()))
