"""A table kept current by merging a change log, resumable by last seq.

Layout under the store folder: ``snapshots/<version>`` holds the replica
rows and ``commits/<version>`` one row ``(version, last_seq)``, written only
after the snapshot, so a stop between the two leaves the previous version
in force. Everything is written with Spark, so the folder may be on any
file system the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators.changelog import REPLICA_COLUMNS, merge_into_replica
from tagwatch.session import path_exists

REPLICA_DDL = ("id bigint, tag_name string, tag_topic string, send_period string, "
               "send_times int, last_seq bigint")


class ReplicaStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        """The commits, or None before the first one."""
        if not path_exists(self.spark, f"{self.path}/commits"):
            return None
        return self.spark.read.schema("version bigint, last_seq bigint").parquet(f"{self.path}/commits")

    def state(self) -> tuple[int, int | None]:
        """(latest committed version, last applied seq); (0, None) when empty."""
        commits = self._commits()
        if commits is None:
            return 0, None
        row = commits.orderBy(F.col("version").desc()).first()
        return (0, None) if row is None else (int(row["version"]), row["last_seq"])

    def current(self) -> DataFrame | None:
        version, _ = self.state()
        if version == 0:
            return None
        return self.spark.read.schema(REPLICA_DDL).parquet(f"{self.path}/snapshots/{version}")

    def apply(self, log: DataFrame) -> DataFrame:
        """Apply the changes after the last applied seq and commit a new
        version; returns the replica table."""
        version, last_seq = self.state()
        new = log if last_seq is None else log.filter(F.col("seq") > F.lit(last_seq))
        top = new.agg(F.max("seq")).first()[0]
        if top is None:
            current = self.current()
            return current if current is not None else \
                self.spark.createDataFrame([], REPLICA_DDL)
        merged = merge_into_replica(self.current(), new).select(*REPLICA_COLUMNS)
        nxt = version + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/snapshots/{nxt}")
        self.spark.createDataFrame([(nxt, int(top))], "version bigint, last_seq bigint") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return self.spark.read.schema(REPLICA_DDL).parquet(f"{self.path}/snapshots/{nxt}")
