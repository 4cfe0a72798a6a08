"""The rule table's change log: parsing, rule state, versions and replicas.

Each change is one JSON envelope (``before``, ``after``, ``op``, ``ts_ms``,
``source.table``) at log position ``seq``. Rule state is keyed by topic: the
last accepted change of a topic decides its rule. The replica of the source
table is keyed by id instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.functions.json import is_json_object
from tagwatch.functions.rules import period_ms, tag_items
from tagwatch.schemas import CHANGE_ENVELOPE

RULE_TABLE = "alarm_rule"
OPS = ["r", "c", "u", "d"]
RULE_FIELDS = ["id", "tag_name", "tag_topic", "send_period", "send_times"]


def _image(img: Column) -> list[Column]:
    return [
        img["id"].try_cast("bigint").alias("id"),
        img["tag_name"].alias("tag_name"),
        img["tag_topic"].alias("tag_topic"),
        img["send_period"].alias("send_period"),
        img["send_times"].try_cast("int").alias("send_times"),
    ]


def envelope(changes: DataFrame) -> DataFrame:
    """Distinct changes by seq with the envelope parsed against an explicit
    schema. Adds ``parses``, ``op``, ``ts_ms``, ``source_table``, the images
    ``before`` / ``after`` (null unless a JSON object) and ``reason``: the
    first of bad_json, other_table, bad_op, no_image, null_topic, null_tags
    and bad_period that holds, null for a change the rule state applies."""
    parsed = changes.dropDuplicates(["seq"]).select(
        "seq", "json",
        is_json_object(F.col("json")).alias("parses"),
        F.from_json("json", CHANGE_ENVELOPE).alias("env"),
        is_json_object(F.get_json_object("json", "$.before")).alias("has_before"),
        is_json_object(F.get_json_object("json", "$.after")).alias("has_after"),
    )
    ok = F.col("parses")
    op = F.when(ok, F.col("env.op"))
    img = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    has_img = F.when(op == "d", F.col("has_before")).otherwise(F.col("has_after"))
    out = parsed.select(
        "seq", "json", "parses",
        op.alias("op"),
        F.when(ok, F.col("env.ts_ms").try_cast("bigint")).alias("ts_ms"),
        F.when(ok, F.col("env.source.table")).alias("source_table"),
        has_img.alias("has_image"),
        F.struct(*_image(img)).alias("img"),
        F.when(F.col("has_before"), F.struct(*_image(F.col("env.before")))).alias("before"),
        F.when(F.col("has_after"), F.struct(*_image(F.col("env.after")))).alias("after"),
    )
    usable = (F.col("parses") & F.coalesce(F.col("source_table") == RULE_TABLE, F.lit(False))
              & F.coalesce(F.col("op").isin(*OPS), F.lit(False)) & F.col("has_image"))
    upsert = F.col("op") != "d"
    reason = (
        F.when(~F.col("parses"), F.lit("bad_json"))
        .when(~F.coalesce(F.col("source_table") == RULE_TABLE, F.lit(False)), F.lit("other_table"))
        .when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), F.lit("bad_op"))
        .when(~F.col("has_image"), F.lit("no_image"))
        .when(F.col("img.tag_topic").isNull(), F.lit("null_topic"))
        .when(upsert & F.col("img.tag_name").isNull(), F.lit("null_tags"))
        .when(upsert & period_ms(F.col("img.send_period")).isNull(), F.lit("bad_period"))
    )
    return out.withColumn("usable", usable).withColumn("reason", reason)


def parse_rule_changes(changes: DataFrame) -> DataFrame:
    e = envelope(changes)
    rule = [F.when(F.col("usable"), F.col(f"img.{f}")).alias(f) for f in RULE_FIELDS]
    return e.select("seq", "op", "ts_ms", "source_table", "usable", *rule)


def rule_change_rejects(changes: DataFrame) -> DataFrame:
    return envelope(changes).filter(F.col("reason").isNotNull()) \
        .select("seq", "op", "ts_ms", "reason")


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Changes the topic-keyed rule state applies, with the rule image."""
    return envelope(changes).filter(F.col("reason").isNull()).select(
        "seq", "op", "ts_ms", *[F.col(f"img.{f}").alias(f) for f in RULE_FIELDS])


def latest_rules(changes: DataFrame) -> DataFrame:
    """The rule of each topic after the whole log: its last accepted change,
    unless that change is a delete."""
    last = accepted_changes(changes).groupBy("tag_topic").agg(
        F.max_by(F.struct("op", "id", "tag_name", "send_period", "send_times", "seq"),
                 F.col("seq")).alias("r"))
    return last.filter(F.col("r.op") != "d").select(
        "tag_topic", "r.id", "r.tag_name", "r.send_period", "r.send_times", "r.seq")


def rule_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals of each topic's rule: a version starts at an accepted
    r/c/u change (from the beginning for r) and ends at the topic's next
    accepted change in seq order."""
    return as_versions(with_valid_to(accepted_changes(changes)))


def with_valid_to(accepted: DataFrame) -> DataFrame:
    """Accepted changes with the time of their topic's next one."""
    return accepted.withColumn("valid_to", F.lead("ts_ms").over(
        Window.partitionBy("tag_topic").orderBy("seq")))


def as_versions(followed: DataFrame) -> DataFrame:
    """Rule versions of accepted changes that carry ``valid_to``."""
    return (followed.filter(F.col("op") != "d")
            .select("tag_topic", "seq", "id", "tag_name", "send_period", "send_times",
                    F.when(F.col("op") == "r", F.lit(None).cast("bigint"))
                    .otherwise(F.col("ts_ms")).alias("valid_from"),
                    "valid_to"))


def _key_events(changes: DataFrame) -> DataFrame:
    """Replica events keyed by id: an upsert of after.id for r/c/u (plus a
    delete of before.id when it differs) and a delete of before.id for d."""
    e = envelope(changes).filter(F.col("usable"))
    upserts = e.filter(F.col("op") != "d").select(
        "seq", F.col("after.id").alias("id"), F.lit(False).alias("deleted"),
        *[F.col(f"after.{f}").alias(f) for f in RULE_FIELDS if f != "id"])
    nulls = [F.lit(None).cast(t).alias(f) for f, t in
             [("tag_name", "string"), ("tag_topic", "string"), ("send_period", "string"),
              ("send_times", "int")]]
    moved = e.filter((F.col("op") != "d") & F.col("before.id").isNotNull()
                     & ~F.col("before.id").eqNullSafe(F.col("after.id"))).select(
        "seq", F.col("before.id").alias("id"), F.lit(True).alias("deleted"), *nulls)
    deletes = e.filter(F.col("op") == "d").select(
        "seq", F.col("before.id").alias("id"), F.lit(True).alias("deleted"), *nulls)
    return upserts.unionByName(moved).unionByName(deletes).filter(F.col("id").isNotNull())


REPLICA_COLUMNS = ["id", "tag_name", "tag_topic", "send_period", "send_times", "last_seq"]


def merge_into_replica(replica: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply a slice of the change log to a replica keyed by id.

    The last event per id within the slice wins; ids the slice does not touch
    keep their row. Applying the log in consecutive slices equals one pass.
    """
    last = _key_events(changes).groupBy("id").agg(
        F.max_by(F.struct("deleted", "tag_name", "tag_topic", "send_period", "send_times", "seq"),
                 F.col("seq")).alias("e"))
    touched = last.select("id", "e.deleted", "e.tag_name", "e.tag_topic", "e.send_period",
                          "e.send_times", F.col("e.seq").alias("last_seq"))
    if replica is None:
        return touched.filter(~F.col("deleted")).select(*REPLICA_COLUMNS)
    kept = replica.join(touched.select("id"), "id", "left_anti").select(*REPLICA_COLUMNS)
    return kept.unionByName(touched.filter(~F.col("deleted")).select(*REPLICA_COLUMNS))


def _text_map(path: str) -> Column:
    return F.from_json(F.get_json_object("json", path), "map<string,string>")


def _diff(before: Column, after: Column) -> Column:
    return F.map_filter(before, lambda k, v: ~v.eqNullSafe(F.try_element_at(after, k)))


def rule_change_tap(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every parseable change flattened: table, type, time, new data and the
    old values of the keys an update changed. A stream passes ``dedupe=False``
    and collapses redelivered seqs where it reads the output, keeping no
    unbounded de-duplication state."""
    d = (changes.dropDuplicates(["seq"]) if dedupe else changes) \
        .filter(is_json_object(F.col("json")))
    env = F.from_json("json", CHANGE_ENVELOPE)
    both = is_json_object(F.get_json_object("json", "$.before")) \
        & is_json_object(F.get_json_object("json", "$.after"))
    op = env["op"]
    kind = (F.when(op.isin("c", "r"), F.lit("insert")).when(op == "u", F.lit("update"))
            .when(op == "d", F.lit("delete")))
    return d.select(
        "seq", env["source"]["table"].alias("table"), kind.alias("type"),
        env["ts_ms"].try_cast("bigint").alias("ts"),
        F.get_json_object("json", "$.after").alias("data"),
        F.when(both, _diff(_text_map("$.before"), _text_map("$.after"))).alias("old"),
    )


def changed_columns(changes: DataFrame) -> DataFrame:
    """One row per (seq, column) an update changed, for auditing edits."""
    d = changes.dropDuplicates(["seq"]).filter(
        is_json_object(F.col("json"))
        & is_json_object(F.get_json_object("json", "$.before"))
        & is_json_object(F.get_json_object("json", "$.after")))
    env = F.from_json("json", CHANGE_ENVELOPE)
    with_maps = d.select("seq", env["source"]["table"].alias("table"),
                         _text_map("$.before").alias("b"), _text_map("$.after").alias("a"))
    return with_maps.select("seq", "table", "a", F.explode("b").alias("column", "old_value")) \
        .withColumn("new_value", F.try_element_at(F.col("a"), F.col("column"))) \
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))) \
        .select("seq", "table", "column", "old_value", "new_value")


# Snapshot rows lie below the log's rows in a rule source.
SNAPSHOT_POSITION, LOG_POSITION = -(1 << 62), 1 << 62


def rule_source(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """A snapshot of the rule table continued by its change log, in the order of
    ``position``: snapshot rows by id, then log rows by seq.

    Positions follow from the id or seq alone, so they never collide and stay as
    they are when the log grows. ``changes`` may come from files or from a message
    topic (:func:`tagwatch.sources.tables.read_kafka_changes`). No row is left out.
    """
    snapshot = rules.select(
        F.lit("snapshot").alias("origin"), F.col("id").alias("origin_id"),
        (F.col("id") + F.lit(SNAPSHOT_POSITION)).alias("position"), F.lit("r").alias("op"),
        F.lit(None).cast("bigint").alias("ts_ms"), F.lit(True).alias("usable"), *RULE_FIELDS,
        F.lit(None).cast("string").alias("binlog_file"), F.lit(None).cast("bigint").alias("binlog_pos"))

    def source(field: str) -> Column:
        return F.when(F.col("parses"), F.get_json_object("json", f"$.source.{field}"))

    log = envelope(changes).select(
        F.lit("log").alias("origin"), F.col("seq").alias("origin_id"),
        (F.col("seq") + F.lit(LOG_POSITION)).alias("position"), "op", "ts_ms", "usable",
        *[F.when(F.col("usable"), F.col(f"img.{f}")).alias(f) for f in RULE_FIELDS],
        source("file").alias("binlog_file"), source("pos").try_cast("bigint").alias("binlog_pos"))
    return snapshot.unionByName(log)


def tag_watch_history(changes: DataFrame) -> DataFrame:
    """Since when and until when each tag was watched on a topic: one row for each
    unbroken run of rule versions that list the tag, with the edits that began and
    ended it (null while it lasts)."""
    by_seq = Window.partitionBy("tag_topic").orderBy("seq")
    edits = accepted_changes(changes).select(
        F.col("tag_topic").alias("topic"), "seq", "op", "ts_ms", "tag_name",
        F.row_number().over(by_seq).alias("n"), F.lead("seq").over(by_seq).alias("next_seq"),
        F.lead("ts_ms").over(by_seq).alias("next_ms"))
    watched = edits.where("op <> 'd'").withColumn(
        "tag", F.explode(F.array_distinct(tag_items(F.col("tag_name")))))
    run = F.col("n") - F.row_number().over(Window.partitionBy("topic", "tag").orderBy("n"))
    began = F.when(F.col("op") != "r", F.col("ts_ms"))
    return watched.withColumn("run", run).groupBy("topic", "tag", "run").agg(
        F.min("seq").alias("from_seq"), F.max_by("next_seq", "n").alias("until_seq"),
        F.min_by(began, "n").alias("watched_from"), F.max_by("next_ms", "n").alias("watched_until")).drop("run")


def snapshot_as_changes(rules: DataFrame, snapshot_ms: int, first_seq: int = 1) -> DataFrame:
    """A snapshot of the rule table (read with ``spark.read.jdbc`` or from
    files) as ``r`` change records, so it can be unioned in front of a
    change log. A row's seq is ``first_seq + id``: ids are unique, and when
    two rows name one topic the larger id is applied last and wins, as in
    the rule table itself."""
    image = F.struct(*[F.col(f).alias(f) for f in RULE_FIELDS])
    env = F.struct(
        F.lit(None).cast("string").alias("before"), image.alias("after"), F.lit("r").alias("op"),
        F.lit(int(snapshot_ms)).alias("ts_ms"),
        F.struct(F.lit(RULE_TABLE).alias("table")).alias("source"))
    return rules.filter(F.col("id").isNotNull()).select(
        (F.lit(int(first_seq)) + F.col("id")).cast("bigint").alias("seq"), F.to_json(env).alias("json"))
