"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes ``<table>/batch_id=<id>`` in overwrite mode, so a batch
replayed after a restart replaces its own output instead of adding to it.
Readers see one table with a ``batch_id`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwatch.session import path_exists, remove_path


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The table, or None before its first batch was written."""
    if not path_exists(spark, table):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(table)


def earlier_batches(spark: SparkSession, table: str, batch_id: int,
                    schema: str | None = None) -> DataFrame | None:
    df = read_batches(spark, table, schema)
    return None if df is None else df.filter(F.col("batch_id") < F.lit(int(batch_id)))


class BatchState:
    """What a job carries from one micro-batch to the next: a table of columns ``ddl``, written
    anew for each batch under ``path``, so that a batch that runs again starts from the same.

    Of the tables that this run wrote, the last ``keep`` stay (all, if None).
    """

    def __init__(self, path: str, ddl: str, keep: int | None = 2) -> None:
        self.path, self.ddl, self.keep, self._own = path, ddl, keep, []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left."""
        if batch_id == 0:
            return spark.createDataFrame([], self.ddl)
        return spark.read.schema(self.ddl).parquet(f"{self.path}/batch_id={batch_id - 1}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)
        self._own.append(f"{self.path}/batch_id={batch_id}")
        while self.keep and len(self._own) > self.keep:
            remove_path(df.sparkSession, self._own.pop(0))


class Ledger:
    """Which log records have landed, as ranges of positions in each log.

    A log that arrives in order is one range however long it grows, so redelivered records
    are found without reading what has landed. ``logs`` name a log, ``position`` a record in it.
    """

    def __init__(self, path: str, logs: str, position: str) -> None:
        self.logs = [column.split()[0] for column in logs.split(", ") if column]
        self.position = position
        self.state = BatchState(path, ", ".join(filter(None, [logs, "first bigint, last bigint"])))

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` that no earlier batch had, one per record, and note them."""
        spark, keys = batch.sparkSession, [*self.logs, self.position]
        ranges = self.state.before(spark, batch_id)
        found = batch.select(*keys).distinct().persist()
        here = found.select(*self.logs, F.col(self.position).alias("first"), F.lit(None).cast("bigint").alias("last"))
        in_order = Window.partitionBy(*self.logs).orderBy("first", F.desc_nulls_last("last"))
        known = (here.unionByName(ranges).withColumn("until", F.last("last", ignorenulls=True).over(in_order))
                 .where("last is null and first <= until").select(*self.logs, F.col("first").alias(self.position)))

        before = Window.partitionBy(*self.logs).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        covered = here.withColumn("last", F.col("first")).unionByName(ranges)
        begins = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
        pieces = covered.withColumn("begins", begins).withColumn("piece", F.sum(F.col("begins").cast("int")).over(
            Window.partitionBy(*self.logs).orderBy("first").rowsBetween(Window.unboundedPreceding, 0)))
        self.state.write(pieces.groupBy(*self.logs, "piece").agg(
            F.min("first").alias("first"), F.max("last").alias("last")).drop("piece"), batch_id)
        found.unpersist()
        return batch.dropDuplicates(keys).join(known, keys, "left_anti")
