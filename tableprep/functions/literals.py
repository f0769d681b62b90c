"""Reading stored profile texts.

Profiles were stored as the Python literal of a list of dicts, e.g.
``[{'feature': 'age', 'type': 'int', 'unique': 70, 'missing': '0.0000',
'stats': [{'count': '100'}, {'mean': '38.2'}, ...], 'usage': ''}]``.
They are read with :func:`ast.literal_eval` (which only accepts literals and
never executes code) inside an Arrow-batched pandas UDF: each text is small
(one entry per column of a file), so this is a per-row helper, not a
processing engine.  A text that is cut short or otherwise unreadable yields
``ok = false``.
"""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("unique", T.LongType()),
    T.StructField("missing", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.StringType()),
    T.StructField("max", T.StringType()),
    T.StructField("median", T.DoubleType()),
])

PARSED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
])


# Ship this module's functions to Python workers by value, so the UDF runs
# on executors where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text(v):
    return None if v is None else str(v)


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        try:
            f = float(v)
            return int(f) if f.is_integer() else None
        except (TypeError, ValueError, OverflowError):
            return None


def _float(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def parse_profile_text(text: str | None) -> dict:
    """{'ok': bool, 'entries': [...]} for one stored profile text."""
    if text is None:
        return {"ok": False, "entries": None}
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return {"ok": False, "entries": None}
    if isinstance(value, tuple):
        value = list(value)
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return {"ok": False, "entries": None}
    entries = []
    for e in value:
        stats = {}
        for s in e.get("stats") or []:
            if isinstance(s, dict):
                stats.update(s)
        entries.append({
            "feature": _text(e.get("feature")),
            "type": _text(e.get("type")),
            "unique": _int(e.get("unique")),
            "missing": _text(e.get("missing")),
            "usage": _text(e.get("usage")),
            "count": _int(stats.get("count")),
            "mean": _float(stats.get("mean")),
            "stddev": _float(stats.get("stddev")),
            "min": _text(stats.get("min")),
            "max": _text(stats.get("max")),
            "median": _float(stats.get("median")),
        })
    return {"ok": True, "entries": entries}


@F.pandas_udf(PARSED)
def _parse_udf(texts: pd.Series) -> pd.DataFrame:
    parsed = [parse_profile_text(t) for t in texts]
    return pd.DataFrame({"ok": [p["ok"] for p in parsed], "entries": [p["entries"] for p in parsed]})


def parse_profile(text: Column) -> Column:
    """struct<ok, entries array<struct>> from a stored profile text column."""
    return _parse_udf(text)
