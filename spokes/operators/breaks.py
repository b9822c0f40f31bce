"""Days on which a station's demand moved to another lasting level: a cumulative-sum test, repeated on both parts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 1.358  # exceeded by about 5 % of long spans of steady demand


def level_breaks(counts: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, float, float, float]]:
    """(first day after, score, mean before, mean after) of every break in daily ``counts``.

    A span's score is the greatest distance of its running sum from an even course, over its standard deviation times the root of its length.
    """
    found, spans = [], [(0, len(counts))]
    while spans:
        begin, end = spans.pop()
        part, n = counts[begin:end].astype(np.int64), end - begin
        total = int(part.sum())
        spread = n * int((part * part).sum()) - total * total  # the variance times n * n
        if n < 2 or spread == 0:
            continue
        away = np.abs(n * np.cumsum(part)[:-1] - total * np.arange(1, n))  # whole numbers, so ties are exact
        at = int(np.argmax(away))
        score = float(away[at]) / np.sqrt(float(spread)) / np.sqrt(n)
        if score > threshold:
            cut = begin + at + 1
            found.append((cut, score, float(counts[begin:cut].mean()), float(counts[cut:end].mean())))
            spans += [(begin, cut), (cut, end)]
    return sorted(found)


def station_demand_breaks(fact: DataFrame, first: date, last: date, threshold: float = THRESHOLD) -> DataFrame:
    """Breaks in the daily departures of every station from ``first`` to ``last``; days without any count 0.

    Departures are counted by station and day first, so a task gets a station's days, not its trips.
    """
    days = (last - first).days + 1
    day = F.datediff(F.to_date("start_time"), F.lit(first)).alias("day")
    departures = fact.where("dq_status = 'VALID' AND start_station_id IS NOT NULL").select(F.col("start_station_id").alias("station_id"), day).where(F.col("day").between(0, days - 1))
    daily = departures.groupBy("station_id", "day").count().groupBy("station_id").agg(F.collect_list("day").alias("days"), F.collect_list("count").alias("counts"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for station, at, counts in zip(*(c.to_pylist() for c in batch.columns)):
                course = np.zeros(days, np.int64)
                course[at] = counts
                rows += [(station, first + timedelta(days=d), *rest) for d, *rest in level_breaks(course, threshold)]
            kinds = (pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.float64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["station_id", "break_date", "score", "mean_before", "mean_after"])

    return daily.mapInArrow(test, "station_id string, break_date date, score double, mean_before double, mean_after double")
