"""Refreshes the rental fact from what changed: new rental lines, and riders, bikes or stations whose validity flipped.

Each rental has one state row: its latest line, its fact row once it has had one, and when it was held back
and released. Rentals that are valid lie in the month of their first line; all others wait in a part of
their own. A batch reads its new lines and the waiting rentals, looks up only
the ids of rentals whose references were lost, and rewrites only the months that change. Rentals it doesn't touch
count as merged again, so their time of merging is not stored but is that of the last batch.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.parse import utc_wall
from spokes.operators import merge as M
from spokes.operators import validate as V
from spokes.operators.dedup import latest_per_key
from spokes.plans import incremental as I
from spokes.plans.monthly import MONTH, MonthlyTable, month_of
from spokes.plans.warehouse import CURATED, VALIDATED, Warehouse, version_of
from spokes.tables import LOADED_COL, RawTables

WAITING = "waiting"
VALUES = tuple(c for c in M.FACT_COLUMNS if c not in ("rental_id", "ingestion_ts", "is_flagged"))
REFERENCES = tuple(column for _, column in V.REFERENCE_ORDER)
_LINE = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in M.FACT_SCHEMA if f.name in VALUES)
STATE_SCHEMA = (
    f"rental_id string, latest struct<{_LINE}>, fact struct<{_LINE}>, is_flagged boolean, valid boolean, merged_at timestamp, "
    "first_loaded timestamp, held_since timestamp, missing string, released_at timestamp"
)
COLUMNS = ("rental_id", "latest", "fact", "is_flagged", "valid", "merged_at", "first_loaded", "held_since", "missing", "released_at", MONTH)


def rental_states(wh: Warehouse) -> MonthlyTable:
    return MonthlyTable(wh, CURATED, "rental_states", STATE_SCHEMA)


def _place() -> Column:
    return F.when(F.col("valid"), month_of(utc_wall("first_loaded"))).otherwise(F.lit(WAITING)).alias(MONTH)


def _fact_row(first: Column, last: Column) -> Column:
    """A fact row with the identity of its first valid line and the measures of its last."""
    return F.struct(*[(last if c in M.FACT_UPDATE_COLUMNS else first)[c].alias(c) for c in VALUES])


def _hit(line: Column) -> Column:
    return M.anomaly_flag(line["duration_sec"], line["speed_kmh"], line["distance_km"])


def _validate(raw: RawTables, wh: Warehouse, batch_time: datetime) -> V.Validated:
    """The validated stations, bikes and riders as of a batch, stored."""
    as_of, version = batch_time.astimezone(timezone.utc).replace(tzinfo=None), version_of(batch_time)
    seen = RawTables(*(df.filter(F.col(LOADED_COL) <= F.lit(batch_time)) for df in raw.frames()))
    return V.Validated(
        wh.replace(V.validate_stations(seen.stations, as_of), VALIDATED, "stations_valid", version),
        wh.replace(V.validate_bikes(seen.bikes, as_of), VALIDATED, "bikes_valid", version),
        wh.replace(V.validate_users(seen.users, as_of), VALIDATED, "users_valid", version), rentals=None,
    )


def missing_at_arrival(versions: DataFrame, intervals: dict[str, DataFrame]) -> DataFrame:
    """(rental_id, missing) of rentals whose first version lacked a valid reference when it arrived, with the first it lacked."""
    state, failed = versions.where("first").select("rental_id", F.col("s").alias("arrived"), *REFERENCES), F.lit(None).cast("string")
    for name, column in reversed(V.REFERENCE_ORDER):
        found = intervals[column].select(F.col(column).alias("ref"), F.col("vs").alias(f"{name}_vs"), F.col("ve").alias(f"{name}_ve"))
        state = state.join(found, (F.col(column) == F.col("ref")) & (F.col("arrived") >= F.col(f"{name}_vs")) & (F.col("arrived") < F.col(f"{name}_ve")), "left")
        state = state.withColumn("missing", F.when(F.col(f"{name}_vs").isNull(), F.lit(name)).otherwise(failed)).drop("ref", column, f"{name}_vs", f"{name}_ve")
        failed = F.col("missing")
    return state.where("missing IS NOT NULL").select("rental_id", "missing")


def fold_states(raw: RawTables, batches: DataFrame) -> DataFrame:
    """Every rental's state after all ``batches``, in one pass over all lines.

    References are checked on the versions' ids and times alone; whole lines are shuffled by rental only.
    """
    time = lambda t: F.timestamp_micros(t)
    intervals = {column: df.checkpoint() for column, df in I.valid_intervals(raw, batches).items()}
    earlier = F.lag("s").over(Window.partitionBy("rental_id").orderBy("s"))
    versions = I.rental_versions(raw.rentals).select("rental_id", "s", "e", earlier.isNull().alias("first"), *REFERENCES, F.struct(*VALUES).alias("line")).checkpoint()
    lines = versions.select("rental_id", "s", "line").repartition("rental_id").groupBy("rental_id").agg(
        F.min("s").alias("arrived"), F.max_by("line", "s").alias("latest"), F.map_from_entries(F.collect_list(F.struct("s", "line"))).alias("lines")
    )
    valid = I.while_valid(versions.select("rental_id", "s", "e", F.col("s").alias("version"), *REFERENCES, _hit(F.col("line")).alias("hit")), intervals).groupBy("rental_id").agg(
        F.min("s").alias("entered"), F.min_by("version", "s").alias("first_valid"), F.max_by("version", "s").alias("last_valid"), F.max("e").alias("left"), F.max("hit").alias("is_flagged")
    )
    before = batches.select(F.col("t").alias("left"), F.lag("batch_time").over(Window.orderBy("t")).alias("merged_at"))  # one row per batch
    state = lines.join(valid, "rental_id", "left").join(missing_at_arrival(versions, intervals), "rental_id", "left").join(F.broadcast(before), "left", "left")
    held, line = F.col("missing").isNotNull(), lambda version: F.col("lines")[F.col(version)]
    return state.select(
        "rental_id", "latest", F.when(F.col("entered").isNotNull(), _fact_row(line("first_valid"), line("last_valid"))).alias("fact"), F.coalesce("is_flagged", F.lit(False)).alias("is_flagged"),
        F.coalesce(F.col("left") == I.NEVER, F.lit(False)).alias("valid"), "merged_at", time(F.col("arrived")).alias("first_loaded"), F.when(held, time(F.col("arrived"))).alias("held_since"),
        "missing", F.when(held, time(F.col("entered"))).alias("released_at"),
    ).withColumn(MONTH, _place())


def catch_up(raw: RawTables, wh: Warehouse, batches: DataFrame, upto: datetime) -> None:
    """Store every rental's state after the batch at ``upto``."""
    seen = RawTables(*(df.filter(F.col(LOADED_COL) <= F.lit(upto)) for df in raw.frames()))
    _validate(raw, wh, upto)
    states = fold_states(seen, batches.filter(F.col("batch_time") <= F.lit(upto))).checkpoint()
    months = [r[0] for r in states.select(MONTH).distinct().collect()]
    rental_states(wh).replace_months(states, months, version_of(upto))


def _lost_references(states: DataFrame, now: V.Validated, wh: Warehouse, version: int) -> DataFrame:
    """(rental_id, month) of valid rentals with a reference that was valid before this batch and isn't now."""
    found = []
    for table, key, column in (("users", "user_id", "user_id"), ("bikes", "bike_id", "bike_id"), ("stations", "station_id", "start_station_id")):
        ids = lambda df: df.where("dq_status = 'VALID'").select(F.col(key).alias(column))
        lost = ids(wh.read_before(VALIDATED, f"{table}_valid", version)).join(ids(now.frames()[table]), column, "left_anti").checkpoint()
        if not lost.isEmpty():
            found.append(states.where("valid").select("rental_id", MONTH, f"latest.{column}").join(lost, column, "left_semi").select("rental_id", MONTH))
    return reduce(DataFrame.union, found, states.select("rental_id", MONTH).limit(0))


def propagate(raw: RawTables, wh: Warehouse, since: datetime, batch_time: datetime) -> None:
    """Bring the states from the batch at ``since`` to the next one, at ``batch_time``; repeating it changes nothing."""
    version, table, previous, current = version_of(batch_time), rental_states(wh), F.lit(since), F.lit(batch_time)
    now = _validate(raw, wh, batch_time)
    states = table.read(before=version)
    lines = latest_per_key(raw.rentals.filter((F.col(LOADED_COL) > previous) & (F.col(LOADED_COL) <= current) & F.col("rental_id").isNotNull()), ["rental_id"])
    lines = V.with_trip_metrics(V.type_rental_lines(lines), batch_time).select("rental_id", F.struct(*VALUES).alias("line")).checkpoint()

    waiting = table.read([WAITING], before=version).select("rental_id", MONTH, *[f"latest.{c}" for c in REFERENCES])
    regained = V.kept_by_references(waiting, now.users, now.bikes, now.stations).select("rental_id", MONTH)
    known = states.select("rental_id", MONTH).join(lines, "rental_id", "left_semi")
    touched = known.union(regained).union(_lost_references(states, now, wh, version)).distinct().checkpoint()

    old = table.read([r[0] for r in touched.select(MONTH).distinct().collect()], before=version).join(touched.select("rental_id"), "rental_id", "left_semi")
    both = old.withColumn("known", F.lit(True)).join(lines, "rental_id", "full_outer").withColumn("latest", F.coalesce("line", "latest"))
    checked = V.check_references(both.select("*", *[F.col(f"latest.{c}").alias(c) for c in REFERENCES]), now.users, now.bikes, now.stations)
    new, valid = F.col("known").isNull(), F.col("failed_reference").isNull()
    held_since = F.when(new & ~valid, current).otherwise(F.col("held_since"))
    identity = F.coalesce("fact", "latest")
    changed = checked.select(
        "rental_id", "latest", F.when(valid, _fact_row(identity, F.col("latest"))).otherwise(F.col("fact")).alias("fact"),
        (F.coalesce("is_flagged", F.lit(False)) | (valid & _hit(F.col("latest")))).alias("is_flagged"), valid.alias("valid"),
        F.when(~valid, F.when(F.col("valid"), previous).otherwise(F.col("merged_at"))).alias("merged_at"), F.coalesce("first_loaded", current).alias("first_loaded"),
        held_since.alias("held_since"), F.when(new, F.col("failed_reference")).otherwise(F.col("missing")).alias("missing"),
        F.coalesce("released_at", F.when(valid & held_since.isNotNull(), current)).alias("released_at"),
    ).withColumn(MONTH, _place()).checkpoint()
    months = {r[0] for r in touched.select(MONTH).union(changed.select(MONTH)).distinct().collect()}
    rest = table.read(months, before=version).join(touched.select("rental_id"), "rental_id", "left_anti")
    table.replace_months(rest.select(*COLUMNS).union(changed.select(*COLUMNS)), months, version)


def refresh_changed(raw: RawTables, wh: Warehouse, scheduled: int = 1) -> MonthlyTable:
    """Bring the states to the last landed batch, going on after the last stored one.

    The last ``scheduled`` batches run one by one; a first run folds all before them, as does one that has missed more.
    """
    batches = I.batch_times(raw).checkpoint()
    last = [r[0] for r in batches.orderBy(F.desc("t")).limit(scheduled + 1).select("batch_time").collect()][::-1]
    stored = wh.latest_snapshot(CURATED, "rental_states_months")
    done = int(stored.rsplit("v=", 1)[1]) if stored else -1
    if last and done < version_of(last[0].astimezone(timezone.utc)):
        catch_up(raw, wh, batches, last[0].astimezone(timezone.utc))
    for since, batch_time in zip(last, last[1:]):
        if done < version_of(batch_time.astimezone(timezone.utc)):
            propagate(raw, wh, since.astimezone(timezone.utc), batch_time.astimezone(timezone.utc))
    return rental_states(wh)


def fact_rows(states: DataFrame, last_batch: datetime) -> DataFrame:
    """The rental fact after the batch at ``last_batch``, in which all valid rentals were merged."""
    merged = utc_wall(F.coalesce("merged_at", F.lit(last_batch)))
    return states.where("fact IS NOT NULL").select("rental_id", "fact.*", merged.alias("ingestion_ts"), "is_flagged").select(*M.FACT_COLUMNS)


def held_rentals(states: DataFrame) -> DataFrame:
    """Every rental that was ever held back, the reference it lacked, and when it entered the fact."""
    return states.where("held_since IS NOT NULL").select("rental_id", "held_since", "missing", "released_at")
