"""Keyed records written to a message log, routed by a per-row topic.

With the Spark Kafka connector on the class path, ``kafka_servers`` sends
the rows to Kafka (``topic``, ``key``, ``value`` columns). Otherwise the log
is a parquet folder partitioned by topic; each write job commits atomically,
so a rerun may add whole duplicate records but never alters one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_log(records: DataFrame, path: str | None = None, topic_col: str = "topic",
              kafka_servers: str | None = None) -> None:
    """Write ``records`` (``topic_col``, ``key``, ``value``) to the log."""
    if kafka_servers:
        (records.withColumnRenamed(topic_col, "topic")
         .selectExpr("topic", "key", "value")
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save())
        return
    records.write.mode("append").partitionBy(topic_col).parquet(path)
