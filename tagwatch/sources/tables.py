"""Batch and stream readers of the input tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tagwatch.schemas import TABLES

TASK_ROWS = 500_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Every time in the data model is UTC: windows, dates and time text are
    computed in the session zone, so the readers pin it to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def task_count(table: DataFrame) -> int:
    """Into how many tasks to share out the rows of an input table: one for each task slot,
    and more where ``TASK_ROWS`` would be exceeded. Counting reads the file footers only."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def spread_by(df: DataFrame, cols: list[str | Column], tasks: int | None = None) -> DataFrame:
    """Share out an input table evenly by a hash of ``cols``.

    A scan runs one task per split and never splits a parquet row group, so a few tasks may
    get most rows. Here every core has work, and what a task sorts or aggregates
    stays as small when the table grows. A later de-duplication or
    grouping by ``cols`` and more reuses the partitioning.
    """
    return df.repartition(tasks or task_count(df), *cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<base_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of one input table as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap: str, topics: list[str],
               group_id: str | None = None) -> DataFrame:
    """Subscribe to several topics under one consumer group.

    Needs the Spark Kafka connector on the class path. Returns the frame
    columns ``topic, log_partition, log_offset, log_ts, key, value``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().selectExpr(
        "topic", "partition AS log_partition", "offset AS log_offset",
        "timestamp AS log_ts", "key", "value")


def read_kafka_changes(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """The rule table's change log from a topic of one partition, as ``seq`` and
    ``json``: a record's offset is its place in the log."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest").load()
            .selectExpr("offset AS seq", "CAST(value AS STRING) AS json"))
