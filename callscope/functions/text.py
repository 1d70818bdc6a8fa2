"""Small text rules used across the reports, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.readings import trim_space

_SIGNED_INTEGER = r"^[+-]?\d+$"


def connection_failure(leave_reason: Column) -> Column:
    """1 when the leave reason mentions ``disconnected`` (lower case), 0 otherwise, null for null."""
    return leave_reason.contains("disconnected").cast("int")


def visit_id(custom_keys: Column) -> Column:
    """Integer value of the first custom key, whatever its name; null when absent or not an integer."""
    value = trim_space(F.get(custom_keys, 0).getField("value"))
    return F.when(value.rlike(_SIGNED_INTEGER), value.try_cast("long"))


def integer_text(text: Column) -> Column:
    """A signed decimal integer written as text, trimmed, as a long; null otherwise."""
    value = trim_space(text)
    return F.when(value.rlike(_SIGNED_INTEGER), value.try_cast("long"))


def version_major_minor(version: Column) -> Column:
    """``5.7.7.1105`` gives ``5.7``: text up to the second dot, kept as text so 5.10 is not 5.1."""
    return F.when(
        F.size(F.split(version, r"\.", -1)) > 2,
        F.substring_index(version, ".", 2),
    ).otherwise(version)


def is_unknown_device(device: Column) -> Column:
    """Device text that marks an attendee who did not sign in (``Unknown`` in any case or padding)."""
    return F.lower(trim_space(device)) == F.lit("unknown")


def flag_text(flag: Column) -> Column:
    """A boolean feature as the report's ``'Yes'``/``'No'`` text; null counts as ``'No'``."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def decimal_text(x: Column) -> Column:
    """A double as plain decimal text with at least one digit after the point (``45.0``, ``53.25``).

    Rendered through a decimal with 10 places, so no scientific notation appears; trailing
    zeros are removed down to one digit after the point.
    """
    text = F.regexp_replace(x.cast("decimal(38,10)").cast("string"), "0+$", "")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)
