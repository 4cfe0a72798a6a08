"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.session import run_dir, write_table


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Select columns under new names: ``pick(docs, id="doc_id")``.

    Columns are found by their exact name and position, so further columns
    whose names differ only in case, or repeat, cannot make one ambiguous.
    """
    return _by_position(df).select(
        *[F.col(f"_{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def keep_rows(df: DataFrame, column: str, condition) -> DataFrame:
    """Rows of ``df``, unchanged, for which ``condition(column)`` is true."""
    found = _by_position(df).where(condition(F.col(f"_{df.columns.index(column)}")))
    return found.toDF(*df.columns)


def _by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it
    back, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    return write_table(df, run_dir(df.sparkSession, name))


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def hash_remainder(id_column: str | Column, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``: a split of the rows into folds
    that every job and engine can repeat. A null id counts as empty text."""
    text = F.coalesce((F.col(id_column) if isinstance(id_column, str) else id_column)
                      .cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts


def labelled_sample(labels: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each ``label`` in a table of ``id`` and ``label``, or all
    where there are fewer; the same ones on every run. Null labels are left out."""
    counts = labels.where("label is not null").groupBy("label").count()
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)  # evenly in [0, 1)
    return labels.join(counts, "label").where(place * F.col("count") < per_label).drop("count")


def slices(texts: list[bytes | None], size: int) -> Iterator[list[bytes | None]]:
    """Part a list of texts into runs of about ``size`` bytes, so that work on a run
    has bounded memory. A longer text is a run of its own."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text or b"") > size:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text or b"")
    if run:
        yield run
