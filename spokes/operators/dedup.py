"""Keep one row per key: the latest by a given ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.tables import FILE_COL, LOADED_COL, ROW_COL


def lineage_order() -> tuple[Column, Column, Column]:
    """Tie-break after any business ordering: newest load, then file name and line, all descending."""
    return (F.col(LOADED_COL).desc(), F.col(FILE_COL).desc(), F.col(ROW_COL).desc())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first row under ``order`` followed by the lineage tie-break.

    NULL keys form a single group, as a key of their own. Catalyst turns the
    ``row_number() = 1`` filter into a partial window group limit that runs before the
    shuffle, so each task sends at most one row per key; even a hot or NULL key moves
    only one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order, *lineage_order())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per landed line: exact replays of a (file, line) share all values."""
    return df.dropDuplicates([FILE_COL, ROW_COL])
