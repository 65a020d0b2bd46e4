"""Views over the curated fact shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions.timeutil import wall_clock_lit
from spokeline.operators.dedup import keep_latest
from spokeline.operators.quality import valid_only


def finished_trip_positions(fact: DataFrame, as_of) -> DataFrame:
    """Per bike, its last finished VALID trip (latest end_time, then greatest rental_id)."""
    finished = valid_only(fact).filter(
        F.col("end_time").isNotNull() & (F.col("end_time") <= wall_clock_lit(as_of)))
    return keep_latest(finished.select("bike_id", "rental_id", "end_station_id", "end_time"),
                       "bike_id", [F.col("end_time").desc(), F.col("rental_id").desc()])
