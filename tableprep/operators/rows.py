"""Rows for display: bounded previews and JSON object texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import data_columns, json_ready, q

PREVIEW_ROWS = 20


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """At most ``n`` rows of the table, values unchanged (which rows is open)."""
    return df.select(*[q(c) for c in data_columns(df)]).limit(n)


def json_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row as one JSON object text with the data columns as keys.

    Null values leave their key out, NaN is written as the text "NaN",
    timestamps as ISO text with a 'T' and a fraction only when it is set.
    Columns named in ``keep`` are passed through beside ``json``.
    """
    keep = keep or []
    cols = [c for c in data_columns(df) if c not in keep]
    body = json_ready(df.select(*[q(c) for c in cols]))
    packed = F.to_json(F.struct(*[q(c) for c in body.columns]))
    if not keep:
        return body.select(packed.alias("json"))
    ready = json_ready(df.select(*[q(c) for c in keep + cols]))
    return ready.select(*[q(c) for c in keep],
                        F.to_json(F.struct(*[q(c) for c in cols])).alias("json"))
