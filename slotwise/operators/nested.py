"""Flattening arrays of structs into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_array(df: DataFrame, array_col: str, prefix: str = "", index: str | None = None) -> DataFrame:
    """One row per array element, each struct field as its own column.

    A null or empty array keeps its row once, with the element columns (and
    the index) null, so parents without children survive. ``index`` names an
    optional 0-based position column. The columns are prefixed with ``prefix``.
    """
    fields = df.schema[array_col].dataType.elementType.fieldNames()
    others = [c for c in df.columns if c != array_col]
    pos = index or "_pos"
    exploded = df.select(*others, F.posexplode_outer(array_col).alias(pos, "_element"))
    cols = [F.col(f"_element.{f}").alias(prefix + f) for f in fields]
    keep = [F.col(pos).cast("int").alias(index)] if index else []
    return exploded.select(*others, *keep, *cols)
