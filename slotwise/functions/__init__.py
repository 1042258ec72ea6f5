"""Column expressions: parsing the feed text, layer statistics and labels."""

from slotwise.functions.labels import hour_text, month_text
from slotwise.functions.layers import (
    LAYER_ARRAY_TYPE,
    layer_base_count,
    layer_base_sum,
    layer_max_cover,
    mean_base_height,
    parse_layers,
)
from slotwise.functions.parsing import parse_direction, parse_instant, quantize_speed, trim_space

__all__ = [
    "LAYER_ARRAY_TYPE",
    "hour_text",
    "layer_base_count",
    "layer_base_sum",
    "layer_max_cover",
    "mean_base_height",
    "month_text",
    "parse_direction",
    "parse_instant",
    "parse_layers",
    "quantize_speed",
    "trim_space",
]
