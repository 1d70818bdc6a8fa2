"""Numbering of records by their landing position.

A sign-in's or a quality series' slot is its 0-based rank by (page number, place on the page)
within its meeting occurrence. Ranking a whole occurrence in one window would put a very large
occurrence into one sorting task, so the rank is built in two levels: a window per page (pages
are bounded by the API's page size) gives the place within the page, and a per-page count with
a running sum over the pages of the occurrence (one row per page) gives the page's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by_position(
    rows: DataFrame, group: str | list[str], page: str, pos: str, out: str = "slot"
) -> DataFrame:
    """Add ``out``: 0-based rank of (``page``, ``pos``) within ``group`` (one or more columns).

    ``rows`` must hold each (group, page, pos) once.
    """
    group = [group] if isinstance(group, str) else list(group)
    in_page = Window.partitionBy(*group, page).orderBy(pos)
    ranked = rows.withColumn("_in_page", F.row_number().over(in_page) - F.lit(1))
    before = Window.partitionBy(*group).orderBy(page).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*group, page)
        .agg(F.count(F.lit(1)).alias("_on_page"))
        .withColumn("_offset", F.coalesce(F.sum("_on_page").over(before), F.lit(0)))
        .select(*group, page, "_offset")
    )
    return (
        ranked.join(offsets, [*group, page])
        .withColumn(out, (F.col("_offset") + F.col("_in_page")).cast("int"))
        .drop("_in_page", "_offset")
    )


def slot_map(keys: DataFrame, group: str, page: str, pos: str, out: str = "slot") -> DataFrame:
    """Distinct (group, page, pos) with their slot number."""
    return number_by_position(keys.select(group, page, pos).distinct(), group, page, pos, out)
