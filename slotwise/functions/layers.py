"""Cloud layers: parsing the JSON array and per-record statistics.

Statistics are computed on the parsed array with higher-order functions, so a
record's layers are reduced to three numbers before any shuffle and no second
explode is needed to summarise them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions._cols import as_col

LAYER_TYPE = T.StructType(
    [
        T.StructField("cover", T.LongType()),
        T.StructField("baseHeight", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)
LAYER_ARRAY_TYPE = T.ArrayType(LAYER_TYPE)
# Nothing but one array without brackets inside.
_ONE_ARRAY = r"^\s*\[[^\[\]]*+\]\s*\z"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INNER_LIST = r":\s*\[[^\[\]]*+\]"


def parse_layers(c: Column | str) -> Column:
    """JSON text holding an array of layer objects, as array<struct>.

    Missing fields are null and extra fields are ignored. '[]' is an empty
    array. Null, malformed and non-array text (such as '{}') are null, and so
    is an array with anything but white space after it.
    """
    text = as_col(c)
    # The parser stops where the array ends, so what follows it is ruled out first.
    # Strings and inner lists may hold brackets of their own; they are left out of the look.
    outline = F.regexp_replace(F.regexp_replace(text, _STRING, ""), _INNER_LIST, "")
    return F.when(text.rlike(_ONE_ARRAY) | outline.rlike(_ONE_ARRAY), F.from_json(text, LAYER_ARRAY_TYPE))


def layer_max_cover(layers: Column | str) -> Column:
    """Largest non-null cover among the layers; null when there is none."""
    return F.array_max(F.transform(as_col(layers), lambda l: l["cover"]))


def layer_base_sum(layers: Column | str) -> Column:
    """Sum of the layers' non-null base heights (0 for none, null for null)."""
    return F.aggregate(
        as_col(layers), F.lit(0).cast("bigint"), lambda acc, l: acc + F.coalesce(l["baseHeight"], F.lit(0))
    )


def layer_base_count(layers: Column | str) -> Column:
    """Number of layers with a non-null base height (null for null layers)."""
    return F.aggregate(
        as_col(layers),
        F.lit(0).cast("bigint"),
        lambda acc, l: acc + F.when(l["baseHeight"].isNotNull(), 1).otherwise(0),
    )


def mean_base_height(base_sum: Column | str, base_count: Column | str) -> Column:
    """Mean base height truncated toward zero, as an int; null without heights."""
    s, n = as_col(base_sum), as_col(base_count)
    return F.when(n > 0, (s / n).cast("bigint").cast("int"))
