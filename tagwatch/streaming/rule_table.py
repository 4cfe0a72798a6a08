"""Rule versions kept up to date by each micro-batch of changes.

A batch parses its own changes only. They end the last version of their topics and begin new
ones. What a batch adds or ends is appended to the version table; of several rows for one
change, the latest batch's holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators.changelog import accepted_changes, as_versions, with_valid_to
from tagwatch.streaming.batches import BatchState, earlier_batches, read_batches, write_batch

CHANGE_DDL = ("tag_topic string, seq bigint, op string, ts_ms bigint, id bigint, tag_name string, "
              "send_period string, send_times int")
COLUMNS = [column.split()[0] for column in CHANGE_DDL.split(", ")]
VERSION_DDL = f"{CHANGE_DDL}, valid_to bigint"


def extend_versions(changes: DataFrame, batch_id: int, table: str, last: BatchState) -> None:
    """Add a micro-batch of raw changes (``seq``, ``json``) to the versions in ``table``.

    ``last`` carries each topic's last change. Only where a change comes after a later one of its
    topic are that topic's earlier versions read back.
    """
    spark = changes.sparkSession
    new = accepted_changes(changes).select(*COLUMNS).persist()
    held = last.before(spark, batch_id)
    touched = new.groupBy("tag_topic").agg(F.min("seq").alias("lowest"))
    previous = held.join(touched, "tag_topic").persist()
    late = previous.where("seq > lowest").select("tag_topic")
    joined = previous.where("seq < lowest").select(*COLUMNS).unionByName(new)
    if not late.isEmpty():
        known = current_changes(earlier_batches(spark, table, batch_id, VERSION_DDL))
        joined = joined.unionByName(known.join(late, "tag_topic", "left_semi").select(*COLUMNS))
    write_batch(with_valid_to(joined), table, batch_id)
    row = F.struct(*COLUMNS)
    last.write(held.unionByName(new).groupBy("tag_topic").agg(F.max_by(row, "seq").alias("row"))
               .select("row.*"), batch_id)
    for df in (new, previous):
        df.unpersist()


def current_changes(rows: DataFrame) -> DataFrame:
    """The latest row of each change in a version table."""
    row = F.struct(*COLUMNS, "valid_to")
    return rows.groupBy("tag_topic", "seq").agg(F.max_by(row, "batch_id").alias("row")).select("row.*")


def landed_versions(spark: SparkSession, table: str) -> DataFrame:
    """Rule versions of the changes that have landed, as ``rule_versions`` gives them."""
    rows = read_batches(spark, table, VERSION_DDL)
    if rows is None:
        rows = spark.createDataFrame([], f"{VERSION_DDL}, batch_id bigint")
    return as_versions(current_changes(rows))
