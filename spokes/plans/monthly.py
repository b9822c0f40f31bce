"""Tables stored by month, of which a run rewrites only the months that it changes.

Every run writes its months to a folder of its own and then a small list of where each month
now lies and how many rows it has. Readers follow the newest complete list, so a stopped run is never seen,
a repeated one replaces its own files, and the other months' files stay as they are. Rows are counted
while they are written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spokes.plans.warehouse import Warehouse

MONTH = "month"
UNDATED = "none"


def month_of(time: Column | str) -> Column:
    """A row's month as ``yyyy-MM``; rows without a time share a month of their own."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(UNDATED))


class MonthlyTable:
    """One table of a warehouse with a text column ``month``; ``schema`` is that of its other columns."""

    def __init__(self, wh: Warehouse, layer: str, name: str, schema: str):
        self.wh, self.layer, self.name, self.schema = wh, layer, name, f"{schema}, {MONTH} string"

    def _places(self, before: int | None) -> list[tuple[str, int, int]]:
        """(month, version that wrote it, rows) as of the newest list, or the newest one older than ``before``."""
        name = f"{self.name}_months"
        found = self.wh.read(self.layer, name) if before is None else self.wh.read_before(self.layer, name, before)
        return [] if found is None else sorted(tuple(r) for r in found.select(MONTH, "version", "rows").collect())

    def read(self, months: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those of some ``months``, as of the newest run or the last one before a version."""
        wanted = None if months is None else set(months)
        base = self.wh.path(self.layer, self.name)
        paths = [f"{base}/v={v:08d}/{MONTH}={m}" for m, v, rows in self._places(before) if rows and (wanted is None or m in wanted)]
        if not paths:
            return self.wh.spark.createDataFrame([], self.schema)
        return self.wh.spark.read.schema(self.schema).option("basePath", base).parquet(*paths).drop("v")

    def row_count(self, before: int | None = None) -> int:
        """How many rows the table has, without reading it."""
        return sum(rows for _, _, rows in self._places(before))

    def replace_months(self, rows: DataFrame, months: Iterable[str], version: int) -> int:
        """Store ``rows`` as all there is of ``months``, and return the table's row count."""
        months = sorted(set(months))
        written = {}
        if months:
            counts = Observation()
            each = [F.count_if(F.col(MONTH) == m).alias(f"m{i}") for i, m in enumerate(months)]
            balanced = rows.hint("rebalance", MONTH).observe(counts, *each)
            balanced.write.mode("overwrite").partitionBy(MONTH).parquet(f"{self.wh.path(self.layer, self.name)}/v={version:08d}")
            written = {m: (m, version, counts.get[f"m{i}"]) for i, m in enumerate(months)}
        places = {m: (m, v, n) for m, v, n in self._places(version)} | written
        self.wh.replace(self.wh.spark.createDataFrame(list(places.values()), f"{MONTH} string, version long, rows long").coalesce(1), self.layer, f"{self.name}_months", version)
        return sum(n for _, _, n in places.values())
