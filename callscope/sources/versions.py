"""Keyed tables that change by adding versions of their rows.

A version holds the new rows of some keys and replaces all earlier rows of these keys, also where it
has none left. It is written to a folder of its own, ``{table}/order={order}/attempt={attempt}``, and
counts once its writer has finished, so files of other keys stay as they are and a writer that breaks
off changes nothing. A repeated writer adds an attempt with the same order; the last finished one counts.

Readers take each key's rows from its highest order. `compact` merges what a reader would see into a
base, after which older versions are no longer read. It deletes nothing: what lies below the base may
be removed once no reader uses it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from callscope.sources.tables import list_folder, overwrite_partitions, path_exists

#: Versions after which a writer merges them first.
MOST_VERSIONS = 20
HELD = StructField("_held", BooleanType())


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the sub-folders named ``{prefix}={number}``, in order."""
    names = (name.partition("=") for name in list_folder(spark, path))
    return sorted(int(number) for kind, _, number in names if kind == prefix)


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The last finished attempt in the folder of a version or base."""
    for attempt in reversed(_numbered(spark, folder, "attempt")):
        if path_exists(spark, f"{folder}/attempt={attempt}/_SUCCESS"):
            return f"{folder}/attempt={attempt}"
    return None


def _write(rows: DataFrame, folder: str, partition_by: list[str] | None) -> None:
    attempt = max(_numbered(rows.sparkSession, folder, "attempt"), default=-1) + 1
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(f"{folder}/attempt={attempt}")


class VersionedTable:
    """A table at ``path`` whose rows of one ``key`` (column names) are replaced together."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], partition_by: list[str] | None = None):
        self.spark, self.path, self.schema, self.key, self.partition_by = spark, path, schema, key, partition_by

    def base(self) -> tuple[int, str] | None:
        """Order and folder of the newest finished base."""
        for order in reversed(_numbered(self.spark, self.path, "base")):
            if found := _finished(self.spark, f"{self.path}/base={order}"):
                return order, found
        return None

    def versions(self, after: int | None = None) -> dict[int, str]:
        """Folders of the finished versions after the base (or after ``after``, if that is later) by order."""
        base = self.base()
        least = max(-1 if base is None else base[0], -1 if after is None else after)
        found = {n: _finished(self.spark, f"{self.path}/order={n}") for n in _numbered(self.spark, self.path, "order") if n > least}
        return {n: folder for n, folder in found.items() if folder}

    def add(self, order: int, rows: DataFrame, keys: DataFrame) -> None:
        """Replace the rows of ``keys`` (each key once) by ``rows``; keys without rows lose theirs.

        ``order`` counts from 0 and is higher for later states of the table.
        """
        base = self.base()
        if base is not None and order <= base[0]:
            raise ValueError(f"versions up to {base[0]} have been merged; {order} can no longer be replaced")
        if sum(n < order for n in self.versions()) > MOST_VERSIONS:
            self.compact(before=order)
        held = keys.select(*self.key).join(rows.withColumn("_held", F.lit(True)), self.key, "left")
        held = held.withColumn("_held", F.coalesce("_held", F.lit(False)))
        _write(held.select(*self.schema.fieldNames(), "_held"), f"{self.path}/order={order}", self.partition_by)

    def _read(self, folder: str, order: int) -> DataFrame:
        rows = self.spark.read.schema(StructType([*self.schema.fields, HELD])).parquet(folder)
        return rows.withColumn("_order", F.lit(order))

    def changes(self, after: int | None = None, before: int | None = None) -> DataFrame:
        """The latest rows of the keys that changed since the base (or ``after`` an order).

        ``_held`` is false in the one row of a key that has lost its rows.
        """
        folders = {n: f for n, f in self.versions(after).items() if before is None or n < before}
        nothing = self.spark.createDataFrame([], StructType([*self.schema.fields, HELD])).withColumn("_order", F.lit(0))
        rows = reduce(DataFrame.unionByName, (self._read(f, n) for n, f in folders.items()), nothing)
        if len(folders) > 1:
            rows = rows.join(rows.groupBy(*self.key).agg(F.max("_order").alias("_order")), [*self.key, "_order"])
        return rows.select(*self.schema.fieldNames(), "_held")

    def read(self, before: int | None = None) -> DataFrame:
        """The table's rows, each key's from its latest version (of those ``before`` an order)."""
        columns, base, changes = self.schema.fieldNames(), self.base(), self.changes(before=before)
        rows = changes.filter("_held").select(*columns)
        if base is None:
            return rows
        kept = self._read(base[1], base[0]).join(changes.select(*self.key).distinct(), self.key, "left_anti")
        return kept.select(*columns).unionByName(rows)

    def compact(self, before: int | None = None) -> None:
        """Merge the finished versions (those ``before`` an order) into a new base."""
        orders = [n for n in self.versions() if before is None or n < before]
        if orders:
            merged = self.read(before).withColumn("_held", F.lit(True))
            _write(merged, f"{self.path}/base={max(orders)}", self.partition_by)

    def publish(self, copy: str, column: str) -> None:
        """Bring a plain copy of the table, partitioned by ``column``, up to date; `copy` is its path.

        Only partitions that hold, or held, rows of keys changed since the last time are replaced. A run
        that breaks off is made up for by the next one.
        """
        orders = sorted({*(self.base() or ())[:1], *self.versions()})
        done = [n for n in _numbered(self.spark, f"{copy}-published", "order") if path_exists(self.spark, f"{copy}-published/order={n}/_SUCCESS")]
        since, base = max(done, default=-1), self.base()
        if not orders or max(orders) <= since:
            return
        rows, old = self.read(), self.spark.read.schema(self.schema).parquet(copy) if list_folder(self.spark, copy) else None
        if base is not None and base[0] > since:
            touched = rows.select(column) if old is None else rows.select(column).union(old.select(column))
        else:
            changes = self.changes(after=since)
            touched = changes.filter("_held").select(column)
            if old is not None:
                touched = touched.union(old.join(changes.select(*self.key).distinct(), self.key, "left_semi").select(column))
        values = sorted(r[0] for r in touched.distinct().collect())
        overwrite_partitions(rows.filter(F.col(column).isin(*values)), copy, column, values)
        mark = self.spark.createDataFrame([(max(orders),)], "published long")
        mark.write.mode("overwrite").parquet(f"{copy}-published/order={max(orders)}")
