"""Rows printed where they are, for watching a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame, emit: Callable[[str], None] = print) -> None:
    """Print each row as a line of JSON in the log of the executor that holds it, so that
    nothing is gathered; ``emit`` takes the line instead of the log."""
    df.select(F.to_json(F.struct("*"))).foreach(lambda row: emit(row[0]))
