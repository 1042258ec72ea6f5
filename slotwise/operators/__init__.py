"""Reusable DataFrame -> DataFrame operators, parameterised by column names."""

from slotwise.operators.ids import consecutive_ids
from slotwise.operators.intervals import expand_intervals
from slotwise.operators.modes import mode_with_count, rank_values, value_counts
from slotwise.operators.nested import flatten_array
from slotwise.operators.resolve import latest_per_slot
from slotwise.operators.runs import consecutive_runs, missing_runs

__all__ = [
    "consecutive_ids",
    "consecutive_runs",
    "expand_intervals",
    "flatten_array",
    "latest_per_slot",
    "missing_runs",
    "mode_with_count",
    "rank_values",
    "value_counts",
]
