"""Typing the forecast feed, dropping repeated deliveries, quarantining bad records.

A record is usable when both validity bounds parse and the end is not before
the start; every other record is set aside with a reason. Repeated deliveries
are exact copies sharing a ``seq``, so filtering before deduplicating is
equivalent to the other way round and keeps the deduplication shuffle small,
and deduplicating whole rows (a hash aggregation with no buffers, combined on
the map side) gives one row per ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import (
    layer_base_count,
    layer_base_sum,
    layer_max_cover,
    parse_direction,
    parse_instant,
    parse_layers,
    quantize_speed,
    trim_space,
)

MISSING_BOUND = "missing_bound"
END_BEFORE_START = "end_before_start"

RECORD_COLUMNS = [
    "seq",
    "stationId",
    "issue_time",
    "valid_from",
    "valid_to",
    "wind_direction",
    "wind_speed",
    "cloud_layers",
    "type",
    "receivedAt",
]


def typed_columns() -> dict[str, Column]:
    """The typed fields of a forecast record, keyed by their new names."""
    return {
        "issue_time": parse_instant("issueTime"),
        "valid_from": parse_instant("forecastValidFrom"),
        "valid_to": parse_instant("forecastValidTo"),
        "wind_direction": parse_direction("windDirection"),
        "wind_speed": quantize_speed("windSpeed"),
        "cloud_layers": parse_layers("cloudCoverage"),
    }


LAYER_STATISTICS = {"max_cover": layer_max_cover, "base_sum": layer_base_sum, "base_count": layer_base_count}


def select_typed(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed record columns by name; ``max_cover``, ``base_sum`` and ``base_count``
    give the cloud layer statistics without keeping the layers themselves.

    The cloud text is parsed in a projection of its own, once for all that is taken of it.
    """
    t = typed_columns()
    fields = [c for c in columns if c not in LAYER_STATISTICS]
    if len(fields) < len(columns) and "cloud_layers" not in fields:
        fields.append("cloud_layers")
    typed = raw.select(*[t[c].alias(c) if c in t else F.col(c) for c in fields])
    return typed.select(
        *[LAYER_STATISTICS[c]("cloud_layers").alias(c) if c in LAYER_STATISTICS else F.col(c) for c in columns]
    )


def reject_reason(valid_from: Column, valid_to: Column) -> Column:
    """Why a record cannot be expanded into slots, or null when it can."""
    return F.when(valid_from.isNull() | valid_to.isNull(), F.lit(MISSING_BOUND)).when(
        valid_to < valid_from, F.lit(END_BEFORE_START)
    )


def typed_forecasts(raw: DataFrame, columns: Sequence[str] = tuple(RECORD_COLUMNS)) -> DataFrame:
    """The given columns of every distinct record, usable or not (see ``select_typed``)."""
    return select_typed(raw, columns).distinct()


def forecast_records(
    raw: DataFrame, deduplicate: bool = True, columns: Sequence[str] = tuple(RECORD_COLUMNS)
) -> DataFrame:
    """Usable records, typed, with the given columns (see ``select_typed``).

    Only the requested columns are typed and deduplicated, so the
    deduplication shuffle carries narrow rows. With ``deduplicate=False``
    repeated deliveries are kept. Jobs that only keep the latest record of
    each slot use that: copies of one seq are identical, tie in the
    precedence order and resolve to the same row, so the deduplication
    shuffle over the whole feed can be skipped.
    """
    t = typed_columns()
    # the plain null checks reach the Parquet scan; the parse check follows
    bounds_present = F.col("forecastValidFrom").isNotNull() & F.col("forecastValidTo").isNotNull()
    usable = raw.where(bounds_present & reject_reason(t["valid_from"], t["valid_to"]).isNull())
    typed = select_typed(usable, columns)
    return typed.distinct() if deduplicate else typed


def forecast_rejects(raw: DataFrame) -> DataFrame:
    """Distinct records that cannot be expanded, raw text kept, with the reason."""
    t = typed_columns()
    reason = reject_reason(t["valid_from"], t["valid_to"])
    rejected = raw.select(
        "seq", "stationId", "issueTime", "forecastValidFrom", "forecastValidTo", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    return rejected.distinct()


def typed_cast(raw: DataFrame) -> DataFrame:
    """The three instants and the wind direction of every distinct record."""
    t = typed_columns()
    return raw.select(
        "seq",
        t["issue_time"].alias("issue_time"),
        t["valid_from"].alias("valid_from"),
        t["valid_to"].alias("valid_to"),
        t["wind_direction"].alias("wind_direction"),
    ).distinct()


def speed_texts(*frames: DataFrame, column: str = "windSpeed") -> DataFrame:
    """Each distinct non-null speed text of the frames with its quantized value."""
    texts = None
    for f in frames:
        part = f.select(F.col(column).alias("speed_text")).where(F.col("speed_text").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    return texts.distinct().select("speed_text", quantize_speed("speed_text").alias("wind_speed"))


FEED_FIELDS = {
    "issueTime": "issue_time",
    "forecastValidFrom": "valid_from",
    "forecastValidTo": "valid_to",
    "windDirection": "wind_direction",
    "windSpeed": "wind_speed",
    "cloudCoverage": "cloud_layers",
}


def field_quality(raw: DataFrame) -> DataFrame:
    """Per station and feed field: records, and how many lack the field or give it unreadably.

    Text that is null, empty or only white space is missing; other text that can't be typed is
    unreadable. VRB is a valid direction (variable wind) and counts as neither.
    Fields are counted as columns and turned into rows at the end, when there is one row per station.
    """
    t = typed_columns()
    faults = {}
    for field, typed in FEED_FIELDS.items():
        text = trim_space(field)
        missing = F.coalesce(text == "", F.lit(True))
        readable = t[typed].isNotNull() | (text == "VRB" if field == "windDirection" else F.lit(False))
        faults[f"{field}_missing"] = missing
        faults[f"{field}_unreadable"] = ~missing & ~readable
    # repeated deliveries are equal in all of this
    records = raw.select("seq", "stationId", *[c.alias(name) for name, c in faults.items()]).distinct()
    counts = records.groupBy("stationId").agg(F.count(F.lit(1)).alias("records"), *[F.count_if(name).alias(name) for name in faults])
    rows = [F.struct(F.lit(f).alias("field"), "records", F.col(f"{f}_missing").alias("missing"), F.col(f"{f}_unreadable").alias("unreadable")) for f in FEED_FIELDS]
    return counts.select("stationId", F.inline(F.array(*rows)))
