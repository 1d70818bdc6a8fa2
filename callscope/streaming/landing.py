"""Structured Streaming over landed files, with exactly-once results.

Each job reads landed tables as file streams (``trigger(availableNow=True)`` processes what has
landed, then stops; the checkpoint remembers which files were processed, so a restart
resumes without loss or double counting). In ``foreachBatch`` a micro-batch is

1. landed: its rows are written to a store folder named by the batch id (overwrite), so a
   batch replayed after a failure replaces its own earlier copy instead of adding to it;
2. scoped: the keys it touches are listed, and the store's index tells the days they landed on;
3. recomputed: the results of these keys are rebuilt from those days and added to the output as a
   version of their rows (see :mod:`callscope.sources.versions`).

Repeated or late rows simply land again, and the recomputation from the de-duplicated store makes
their effect idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from callscope.context import table_path
from callscope.sources.tables import is_folder


#: Files may carry timestamps this much older than the newest one and still be read: a backfill
#: keeps its old timestamps. Spark would skip files more than a week behind without an error.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landed in ``folder`` (in a folder ``{name}`` or ``{name}.parquet``, or as one file)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for landed in (f"{folder.rstrip('/')}/{name}", table_path(folder, name)):
        if is_folder(spark, landed):
            return reader.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(landed)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def landed_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(data_dir, name)).schema


#: Hash values of a landed store's keys; rows of one value lie together in the files.
STORE_BUCKETS = 1024


def bucket_of(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(STORE_BUCKETS)).cast("int")


class LandedStore:
    """Landed rows of several tables by landing day, with an index of the days on which each key landed.

    ``keys`` names the key column of each table, ``schemas`` its columns (``run_date`` among them). A
    reader that asks for a few keys looks up their days, reads only these days, and skips the parts of
    their files that hold other hash values.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str], schemas: dict[str, StructType]):
        self.spark, self.path, self.keys, self.schemas = spark, path, keys, schemas

    def land(self, batch_id: int, parts: dict[str, DataFrame]) -> DataFrame:
        """Store one micro-batch, a table's rows by its name; returns its distinct keys (column ``key``).

        A replayed batch replaces its own copy.
        """
        days = None
        for name, rows in parts.items():
            rows = rows.withColumn("bucket", bucket_of(self.keys[name]))
            laid_out = rows.hint("rebalance", "run_date").sortWithinPartitions("run_date", "bucket")
            folder = f"{self.path}/{name}/batch={batch_id}"
            laid_out.write.mode("overwrite").partitionBy("run_date").parquet(folder)
            stored = self.spark.read.schema(self._stored(name)).parquet(folder)
            found = stored.select(F.col(self.keys[name]).alias("key"), "bucket", "run_date").distinct()
            days = found if days is None else days.union(found)
        index = f"{self.path}/index/batch={batch_id}"
        days.distinct().sortWithinPartitions("bucket").write.mode("overwrite").parquet(index)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(index).select("key").distinct()

    def _stored(self, name: str) -> StructType:
        return StructType([*self.schemas[name].fields, StructField("bucket", IntegerType())])

    def reader(self, keys: DataFrame) -> Callable[[str], DataFrame]:
        """Reads a table's landed rows of ``keys`` (column ``key``), from the days on which they landed."""
        buckets = sorted(r[0] for r in keys.select(bucket_of("key")).distinct().collect())
        in_buckets = F.col("bucket").isin(*buckets) if len(buckets) < STORE_BUCKETS // 4 else F.lit(True)
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")
        landed = index.filter(in_buckets).join(keys, "key", "left_semi").select("run_date").distinct()
        days = sorted(r[0] for r in landed.collect())

        def read(name: str) -> DataFrame:
            rows = self.spark.read.schema(self._stored(name)).parquet(f"{self.path}/{name}")
            found = rows.filter(F.col("run_date").isin(*days)).filter(in_buckets)
            wanted = keys.withColumnRenamed("key", self.keys[name])
            return found.join(wanted, self.keys[name], "left_semi").select(*self.schemas[name].fieldNames())

        return read


INDEX_SCHEMA = "key string, bucket int, run_date date"


def run_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> None:
    """Process everything landed so far, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler).outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def prefixed(df: DataFrame, source: str) -> DataFrame:
    """Columns of one landed table renamed ``{source}__{column}``, with a ``_source`` tag."""
    return df.select(F.lit(source).alias("_source"), *[F.col(c).alias(f"{source}__{c}") for c in df.columns])


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """One stream over several landed tables: prefixed columns, absent ones null."""
    merged = None
    for source, df in frames.items():
        tagged = prefixed(df, source)
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    return merged


def split_source(batch: DataFrame, source: str, schema: StructType) -> DataFrame:
    """The rows of ``source`` from a micro-batch of :func:`union_sources`, with their own columns."""
    return batch.filter(F.col("_source") == F.lit(source)).select(
        *[F.col(f"{source}__{c}").alias(c) for c in schema.fieldNames()]
    )

