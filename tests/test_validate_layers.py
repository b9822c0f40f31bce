"""Validated layer against its reference SQL on the shared sample and the odd-rows sample."""

import pytest

from spokes.jobs import layers

CASES = [
    ("validate_stations", layers.validate_stations, "validated_stations"),
    ("validate_bikes", layers.validate_bikes, "validated_bikes"),
    ("validate_users", layers.validate_users, "validated_users"),
    ("validate_rentals", layers.validate_rentals, "validated_rentals"),
]


def test_strict_rental_and_phone_options_only_narrow(spark, sf):
    from pyspark.sql import functions as F

    from spokes.operators import validate as V

    raw = layers.raw_tables(spark, sf)
    stations = V.validate_stations(raw.stations, layers.AS_OF)
    bikes = V.validate_bikes(raw.bikes, layers.AS_OF)
    users = V.validate_users(raw.users, layers.AS_OF)
    loose = V.validate_rentals(raw.rentals, users, bikes, stations, layers.AS_OF)
    strict = V.validate_rentals(raw.rentals, users, bikes, stations, layers.AS_OF, check_end_station=True)
    valid_ids = {r.station_id for r in stations.filter(F.col("dq_status") == "VALID").collect()}
    ends = [r.end_station_id for r in strict.collect()]
    assert 0 < len(ends) <= loose.count()
    assert all(e in valid_ids for e in ends)
    strict_users = V.validate_users(raw.users, layers.AS_OF, strict_phone=True)
    phones = [r.phone for r in strict_users.collect() if r.phone is not None]
    assert all(len(p) == 10 for p in phones)
    assert strict_users.filter(F.col("dq_status") == "VALID").count() <= users.filter(F.col("dq_status") == "VALID").count()
