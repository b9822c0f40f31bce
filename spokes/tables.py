"""Raw landing tables: names, column order and readers.

Every raw business column is the text of one CSV field, in file order, followed by
three lineage columns added at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATION_COLUMNS = (
    "station_id", "station_name", "latitude", "longitude", "capacity",
    "neighborhood", "city_zone", "install_date", "status",
)
BIKE_COLUMNS = (
    "bike_id", "bike_type", "status", "purchase_date", "last_service_date",
    "odometer_km", "battery_level", "firmware_version",
)
USER_COLUMNS = (
    "user_id", "customer_name", "dob", "gender", "email", "phone", "address", "city",
    "state", "region", "kyc_status", "registration_date", "is_student", "corporate_id",
)
RENTAL_COLUMNS = (
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "plan_type", "channel",
    "device_info", "start_gps", "end_gps", "is_flagged",
)

FILE_COL = "_metadata_filename"
ROW_COL = "_metadata_file_row_number"
LOADED_COL = "_load_timestamp"
LINEAGE_COLUMNS = (FILE_COL, ROW_COL, LOADED_COL)


class Entity:
    """One landed entity: its raw table, business columns and key."""

    def __init__(self, name: str, table: str, columns: tuple[str, ...], key: str):
        self.name = name
        self.table = table
        self.columns = columns
        self.key = key

    def text_schema(self) -> T.StructType:
        """All business columns as nullable text, in file order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


STATIONS = Entity("stations", "raw_stations", STATION_COLUMNS, "station_id")
BIKES = Entity("bikes", "raw_bikes", BIKE_COLUMNS, "bike_id")
USERS = Entity("users", "raw_users", USER_COLUMNS, "user_id")
RENTALS = Entity("rentals", "raw_rentals", RENTAL_COLUMNS, "rental_id")
ENTITIES = (STATIONS, BIKES, USERS, RENTALS)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<table>.parquet``."""
    return spark.read.parquet(table_path(root, table))


def read_raw(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """An entity's raw table, business columns then lineage, in the canonical order."""
    df = read_table(spark, root, entity.table)
    return df.select(*entity.columns, *LINEAGE_COLUMNS)


class RawTables:
    """The four raw tables of one landing area, read lazily."""

    def __init__(self, stations: DataFrame, bikes: DataFrame, users: DataFrame, rentals: DataFrame):
        self.stations = stations
        self.bikes = bikes
        self.users = users
        self.rentals = rentals

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> RawTables:
        return cls(*(read_raw(spark, root, e) for e in ENTITIES))

    def loaded_before(self, cutoff) -> RawTables:
        """Only rows whose load time is before ``cutoff`` (a zoned timestamp Column or literal)."""
        from pyspark.sql import functions as F

        c = cutoff if not isinstance(cutoff, str) else F.lit(cutoff).cast("timestamp")
        return RawTables(*(df.filter(F.col(LOADED_COL) < c) for df in self.frames()))

    def frames(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return (self.stations, self.bikes, self.users, self.rentals)

    def by_name(self, name: str) -> DataFrame:
        return {"stations": self.stations, "bikes": self.bikes, "users": self.users, "rentals": self.rentals}[name]
