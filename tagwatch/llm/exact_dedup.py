"""Exact duplicates, with frequent texts kept out of the shuffle.

Texts are compared by the SHA-256 of their whitespace-normalised form. A
frequent-items sketch (the Misra-Gries family, built into Spark as
``approx_top_k``) finds digests that hold a large share of the rows. Their
groups are counted exactly and broadcast, so each of their rows is decided
where it lies. All other digests are shuffled as usual, in groups that the
sketch's guarantee keeps small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.common import pick, stored, text_or_empty

# A digest with more than this share of all rows counts as frequent, so at most
# 1 / share digests are ever broadcast.
FREQUENT_SHARE = 0.002
# Counters of the sketch. Its error is under 3.5 / counters of the rows, less than
# half the share above, so no frequent digest is missed.
COUNTERS = 4096


def text_digest(text: str | Column) -> Column:
    """SHA-256, as 32 bytes, of a text with each run of white space made one
    space. A null text counts as empty."""
    one_spaced = F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(one_spaced.cast("binary"), 256))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.

    ``keep_id`` is the smallest id among equal texts. Null texts are empty
    texts. Null ids come last: such a row is kept only where its whole group
    has none. Repeated rows of one id share their ``kept`` value. An empty
    table gives no rows.
    """
    digests = stored(pick(docs, id=id_col, text=text_col)
                     .select("id", text_digest("text").alias("digest")), "digests")
    key = F.xxhash64("digest")
    most = round(1 / frequent_share)
    sketched = digests.agg(
        F.expr(f"approx_top_k(xxhash64(digest), {most}, {COUNTERS})").alias("top"),
        F.count("*").alias("n"))
    # The sketch may count too low by its error, hence half the share.
    candidates = (sketched.select("n", F.explode("top").alias("top"))
                  .where((F.col("top.count") > 1)
                         & (F.col("top.count") >= F.col("n") * (frequent_share / 2)))
                  .select(F.col("top.item").alias("key")))
    winners = stored(
        digests.join(F.broadcast(candidates), key == F.col("key"), "left_semi")
        .groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")),
        "frequent_digests")

    looked_up = digests.join(F.broadcast(winners), "digest", "left")
    frequent = looked_up.where(F.col("group_size").isNotNull())
    same = Window.partitionBy("digest")
    others = (looked_up.where(F.col("group_size").isNull())
              .select("id", "digest", F.min("id").over(same).alias("keep_id"),
                      F.count("*").over(same).alias("group_size")))
    return frequent.unionByName(others).select(
        "id", "digest", "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has.

    All columns stay as they are. Rows are matched by id and text together, so
    a repeated id loses only the texts that are duplicates.
    """
    dropped = (duplicate_groups(docs, id_col, text_col).where(~F.col("kept"))
               .select("id", "digest").distinct())
    names = [f"_{i}" for i in range(len(docs.columns))]
    id_name, text_name = (names[docs.columns.index(c)] for c in (id_col, text_col))
    rows = docs.toDF(*names).withColumn("digest_", text_digest(text_name))
    gone = rows[id_name].eqNullSafe(dropped["id"]) & (rows["digest_"] == dropped["digest"])
    return rows.join(dropped, gone, "left_anti").select(*names).toDF(*docs.columns)
