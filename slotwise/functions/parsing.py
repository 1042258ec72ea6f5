"""Typing the raw feed text with built-in, codegen-friendly expressions.

Every parser returns null for text it does not accept instead of raising, so a
single bad row never fails a job; the ingest job sets such records aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions._cols import as_col

# ISO-8601 instants: date, 'T', hours and minutes, optional seconds and
# fraction, then 'Z' or a numeric offset (extended +02:00 or basic +0200).
INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z"
INSTANT_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XX",
)

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_ONLY = r"^[0-9]+\z"


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset as a UTC instant, else null.

    Impossible dates (2024-02-30), text without a zone and other formats give
    null. An offset names the same instant: 10:00+02:00 equals 08:00Z.
    """
    text = as_col(c)
    # The shape check admits only zoned ISO text; the plain cast then parses
    # it quickly, and the strict patterns cover what the cast does not read
    # (times without seconds). Impossible dates fail both and stay null.
    strict = [F.try_to_timestamp(text, F.lit(p)) for p in INSTANT_PATTERNS]
    return F.when(text.rlike(INSTANT_SHAPE), F.coalesce(text.try_cast("timestamp"), *strict))


def parse_direction(c: Column | str) -> Column:
    """Wind direction text as an integer when only digits remain after trimming.

    '090' is 90; 'VRB', '12.7', '27O', '-10' and empty text are null. 0 and
    360 stay different values.
    """
    text = trim_space(c)
    return F.when(text.rlike(DIGITS_ONLY), text.try_cast("int"))


def quantize_speed(c: Column | str) -> Column:
    """Wind speed text as knots with one decimal, by way of single precision.

    The trimmed text is read as a float and rounded half to even on that
    float's exact binary value: 7.25 -> 7.2, 7.35 -> 7.3 (the float is just
    below 7.35), 7.75 -> 7.8. Text that is not a plain decimal number is null,
    and so is a result that does not fit decimal(3,1) (99.96 -> null).
    """
    text = trim_space(c)
    as_float = text.cast("float").cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL), F.bround(as_float, 1).try_cast("decimal(3,1)"))
