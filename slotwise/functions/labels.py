"""Text labels for slots. The session zone must be UTC (see slotwise.session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions._cols import as_col

HOUR_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTH_FORMAT = "yyyy-MM"


def hour_text(slot: Column | str) -> Column:
    """The slot as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC)."""
    return F.date_format(as_col(slot), HOUR_FORMAT)


def month_text(slot: Column | str) -> Column:
    """The slot's month as 'yyyy-MM' in the session zone (UTC)."""
    return F.date_format(as_col(slot), MONTH_FORMAT)
