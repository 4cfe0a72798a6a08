"""A table rewritten as numbered snapshots, ``<path>/v=<n>``.

Each run reads the newest committed snapshot, merges its new rows and writes
the next one; a stop mid-write leaves the previous snapshot current, and
readers never see a half-written version. Listing goes through the Hadoop
file system, so the folder may be on any storage the cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(p)
        return hp, hp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        root, fs = self._fs_path(self.path)
        if not fs.exists(root):
            return 0
        best = 0
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                done, _ = self._fs_path(f"{self.path}/{name}/_SUCCESS")
                if fs.exists(done):
                    best = max(best, int(name[2:]))
        return best

    def current(self) -> DataFrame | None:
        v = self.version()
        return None if v == 0 else self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame) -> DataFrame:
        nxt = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        return self.spark.read.parquet(f"{self.path}/v={nxt}")
