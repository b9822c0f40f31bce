"""Data-quality verdicts: the first failing rule names the reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
VALID = "VALID"
INVALID = "INVALID"


def first_failure(rules: Sequence[tuple[str, Column]], ok: str = OK) -> Column:
    """The reason of the first rule whose test is true, else ``ok``.

    A rule whose test is NULL does not fire, so undecidable values pass that rule.
    """
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return F.lit(ok) if expr is None else expr.otherwise(F.lit(ok))


def status_of(reason: Column, ok: str = OK) -> Column:
    """VALID when the reason is ``ok``, else INVALID."""
    return F.when(reason == F.lit(ok), F.lit(VALID)).otherwise(F.lit(INVALID))


def flag(test: Column) -> Column:
    """1 when the test is true, 0 when false or undecidable."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0)).cast("int")
