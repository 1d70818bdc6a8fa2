"""Readers for the landed Parquet tables.

Each table is one Parquet dataset ``{data_dir}/{name}.parquet``. Readers return the plain
scan; column pruning and filter push-down happen when callers select and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import table_path

ACCOUNTS = "accounts"
PAST_MEETINGS = "past_meetings"
ATTENDEES = "attendees"
QOS_MINUTES = "qos_minutes"
RESPONSE_PAGES = "response_pages"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNTS)


def past_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAST_MEETINGS)


def attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ATTENDEES)


def qos_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QOS_MINUTES)


def response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSE_PAGES)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop path and its file system, whichever of those that Spark knows."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, in any file system that Spark knows."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders directly in a folder; none if there is no such folder."""
    hadoop_path, fs = _file_system(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)} if fs.exists(hadoop_path) else set()


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, file_format: str = "parquet", **options: str
) -> None:
    """Write a table, replacing what is there (of a partitioned one, only the partitions that have rows)."""
    writer = df.write.format(file_format).options(partitionOverwriteMode="dynamic", **options).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(
    rows: DataFrame, path: str, column: str, values: list, file_format: str = "parquet", **options: str
) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by ``rows``, also where none are left.

    ``rows`` are written once. A partition that existed before and still holds the same files got no
    rows, so it is emptied. A table without any rows gets one empty partition, so that it has a schema.
    """
    spark = rows.sparkSession
    folders = {f"{column}={value}" for value in values}
    before = {folder: list_folder(spark, f"{path}/{folder}") for folder in folders & list_folder(spark, path)}
    write_table(rows, path, [column], file_format, **options)
    stale = [folder for folder, files in before.items() if files == list_folder(spark, f"{path}/{folder}")]
    if not any(name.startswith(f"{column}=") for name in list_folder(spark, path)):
        stale = sorted(folders)[:1]
    for folder in stale:
        write_table(spark.createDataFrame([], rows.drop(column).schema), f"{path}/{folder}", None, file_format)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a shared table."""
    write_table(df, path)
    return spark.read.parquet(path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files below ``folder`` (recursively) as (path, length, modificationTime), contents unread."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(folder)
        .select("path", "length", "modificationTime")
    )


def first_file_containing(spark: SparkSession, folder: str, text: str) -> str | None:
    """The first path (in path order) below ``folder`` whose file name contains ``text``."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    row = list_files(spark, folder).filter(name.contains(text)).agg(F.min("path")).first()
    return row[0] if row else None
