"""Validation of the four feeds: type, clean, deduplicate, then label by quality rules.

Deduplication always comes before the quality rules, so an invalid newest record
replaces a valid older one. Rows are labelled, never dropped, except rentals, which are
kept only when their rider, bike and start station are valid.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import clean, parse
from spokeline.functions.timeutil import date_lit, instant_lit
from spokeline.operators.dedup import keep_latest, lineage_order
from spokeline.operators.quality import apply_dq_rules, valid_only

# Thresholds of the validated layer.
LOW_BATTERY_BELOW = 15
HIGH_USAGE_ABOVE_KM = 50_000
SERVICE_OVERDUE_AFTER_DAYS = 180
MIN_RIDER_AGE_EXCLUSIVE = 10
ULTRA_SHORT_BELOW_SEC = 60
UNREALISTIC_SPEED_ABOVE_KMH = 60

STATION_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude", "capacity", "neighborhood",
    "city_zone", "install_date", "status", "dq_status", "dq_reason", "validated_at",
]
BIKE_COLUMNS = [
    "bike_id", "bike_type", "status", "purchase_date", "last_service_date", "odometer_km",
    "battery_level", "firmware_version", "dq_status", "dq_reason", "low_battery_flag",
    "high_usage_flag", "service_overdue_flag", "firmware_issue_flag", "validated_at",
]
USER_COLUMNS = [
    "user_id", "customer_name", "dob", "gender", "email", "phone", "address", "city",
    "state", "region", "kyc_status", "registration_date", "is_student", "corporate_id",
    "age", "dq_status", "dq_reason", "corporate_user_flag", "student_flag", "validated_at",
]
RENTAL_COLUMNS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "channel", "start_gps", "end_gps",
    "_load_timestamp", "speed_kmh", "ultra_short_trip_flag", "unrealistic_speed_flag",
    "dq_status", "validated_at",
]
# Raw rental fields that validation drops but some rules and models read.
RENTAL_EXTRAS = ["plan_type", "device_info", "is_flagged"]

DEFAULT_AS_OF = "2027-01-10 00:00:00"


def type_stations(raw: DataFrame) -> DataFrame:
    """Parsed station fields plus lineage, before deduplication."""
    return raw.select(
        "station_id",
        F.trim("station_name").alias("station_name"),
        F.round(parse.to_double(F.col("latitude")), 6).alias("latitude"),
        F.round(parse.to_double(F.col("longitude")), 6).alias("longitude"),
        parse.to_whole(F.col("capacity")).alias("capacity"),
        "neighborhood",
        F.upper(F.trim("city_zone")).alias("city_zone"),
        parse.to_date(F.col("install_date")).alias("install_date"),
        clean.standardize(F.col("status"), clean.STATION_STATUS, "UNKNOWN").alias("status"),
        "_load_timestamp", "_metadata_filename", "_metadata_file_row_number",
    ).withColumn("capacity", F.when(F.col("capacity") >= 0, F.col("capacity")))


def label_stations(latest: DataFrame, as_of=DEFAULT_AS_OF, check_geo_range: bool = False, extras: tuple = ()) -> DataFrame:
    """Quality labels on the newest record per station.

    With `check_geo_range`, a latitude or longitude that no place has counts as missing.
    extras: further columns of the records to keep, here and for the other feeds.
    """
    if check_geo_range:
        latest = latest.withColumns({c: F.when(F.abs(c) <= limit, F.col(c)) for c, limit in (("latitude", 90), ("longitude", 180))})
    labelled = apply_dq_rules(latest, [
        ("MISSING_ID", F.col("station_id").isNull()),
        ("MISSING_NAME", F.col("station_name").isNull()),
        ("INVALID_GEO", F.col("latitude").isNull() | F.col("longitude").isNull()),
        ("INVALID_CAPACITY", F.col("capacity").isNull()),
    ])
    return labelled.withColumn("validated_at", instant_lit(as_of)).select(*STATION_COLUMNS, *extras)


def validate_stations(raw: DataFrame, as_of=DEFAULT_AS_OF, check_geo_range: bool = False) -> DataFrame:
    return label_stations(latest_records("stations", type_stations(raw)), as_of, check_geo_range)


def type_bikes(raw: DataFrame, types=clean.BIKE_TYPE, statuses=clean.BIKE_STATUS) -> DataFrame:
    """Parsed bike fields plus lineage, before deduplication. types and statuses are vocabularies."""
    odometer = parse.to_double(F.col("odometer_km"))
    battery = parse.to_double(F.col("battery_level"))
    return raw.select(
        "bike_id",
        clean.standardize(F.col("bike_type"), types, "UNKNOWN", trim=True).alias("bike_type"),
        clean.standardize(F.col("status"), statuses, "UNKNOWN").alias("status"),
        parse.to_date(F.col("purchase_date")).alias("purchase_date"),
        parse.to_date(F.col("last_service_date")).alias("last_service_date"),
        F.when(odometer >= 0, odometer).alias("odometer_km"),
        F.when(battery.between(0, 100), battery).alias("battery_level"),
        "firmware_version",
        "_load_timestamp", "_metadata_filename", "_metadata_file_row_number",
    )


def label_bikes(latest: DataFrame, as_of=DEFAULT_AS_OF, extras: tuple = ()) -> DataFrame:
    """Quality labels and maintenance flags on the newest record per bike."""
    ebike = F.col("bike_type") == F.lit("EBIKE")
    labelled = apply_dq_rules(latest, [
        ("MISSING_ID", F.col("bike_id").isNull()),
        ("INVALID_TYPE", F.col("bike_type") == F.lit("UNKNOWN")),
        ("INVALID_ODOMETER", F.col("odometer_km").isNull()),
        ("INVALID_BATTERY", ebike & F.col("battery_level").isNull()),
        ("INVALID_SERVICE_DATE", F.col("last_service_date") < F.col("purchase_date")),
    ])
    return labelled.withColumns({
        "low_battery_flag": parse.flag(ebike & (F.col("battery_level") < LOW_BATTERY_BELOW)),
        "high_usage_flag": parse.flag(F.col("odometer_km") > HIGH_USAGE_ABOVE_KM),
        "service_overdue_flag": parse.flag(
            F.datediff(date_lit(as_of), F.col("last_service_date")) > SERVICE_OVERDUE_AFTER_DAYS),
        "firmware_issue_flag": parse.flag(
            F.col("firmware_version").isNull() | (F.trim("firmware_version") == F.lit(""))),
        "validated_at": instant_lit(as_of),
    }).select(*BIKE_COLUMNS, *extras)


def validate_bikes(raw: DataFrame, as_of=DEFAULT_AS_OF, types=clean.BIKE_TYPE, statuses=clean.BIKE_STATUS) -> DataFrame:
    return label_bikes(latest_records("bikes", type_bikes(raw, types, statuses)), as_of)


def type_users(raw: DataFrame) -> DataFrame:
    """Parsed and cleaned rider fields plus lineage, before deduplication."""
    return raw.select(
        "user_id",
        F.trim("customer_name").alias("customer_name"),
        parse.to_date(F.col("dob")).alias("dob"),
        clean.standardize(F.col("gender"), clean.GENDER, "OTHER").alias("gender"),
        clean.clean_email(F.col("email")).alias("email"),
        clean.clean_phone(F.col("phone")).alias("phone"),
        "address", "city", "state", "region",
        clean.standardize(F.col("kyc_status"), clean.KYC_STATUS, "UNKNOWN").alias("kyc_status"),
        parse.to_date(F.col("registration_date")).alias("registration_date"),
        parse.to_bool(F.col("is_student")).alias("is_student"),
        "corporate_id",
        "_load_timestamp", "_metadata_filename", "_metadata_file_row_number",
    )


def label_users(latest: DataFrame, as_of=DEFAULT_AS_OF, extras: tuple = ()) -> DataFrame:
    """Age, quality labels and flags on the newest record per rider (age depends on as_of)."""
    with_age = latest.withColumn(
        "age", (F.year(date_lit(as_of)) - F.year("dob")).cast("int"))
    labelled = apply_dq_rules(with_age, [
        ("MISSING_ID", F.col("user_id").isNull()),
        ("MISSING_NAME", F.col("customer_name").isNull()),
        ("MISSING_DOB", F.col("dob").isNull()),
        ("INVALID_AGE", F.col("age") <= MIN_RIDER_AGE_EXCLUSIVE),
        ("INVALID_EMAIL", F.col("email").isNull()),
        ("INVALID_PHONE", F.col("phone").isNull()),
        ("INVALID_KYC", F.col("kyc_status") == F.lit("UNKNOWN")),
    ])
    return labelled.withColumns({
        "corporate_user_flag": parse.flag(F.col("corporate_id").isNotNull()),
        "student_flag": parse.flag(F.col("is_student")),
        "validated_at": instant_lit(as_of),
    }).select(*USER_COLUMNS, *extras)


def validate_users(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return label_users(latest_records("users", type_users(raw)), as_of)


def type_rentals(raw: DataFrame) -> DataFrame:
    """Parse rental fields; keep the raw extras alongside for rules that need them."""
    return raw.select(
        "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id",
        parse.to_local_timestamp(F.col("start_time")).alias("start_time"),
        parse.to_local_timestamp(F.col("end_time")).alias("end_time"),
        parse.to_whole(F.col("duration_sec")).alias("duration_sec"),
        parse.to_double(F.col("distance_km")).alias("distance_km"),
        parse.to_double(F.col("price")).alias("price"),
        "channel", "start_gps", "end_gps",
        *RENTAL_EXTRAS,
        "_load_timestamp", "_metadata_filename", "_metadata_file_row_number",
    )


def dedup_rentals(raw: DataFrame) -> DataFrame:
    """Typed rentals, one row per rental_id: the latest load, then file, then row."""
    return latest_records("rentals", type_rentals(raw))


# Per feed: key and the record date that orders records before the lineage tie-break.
FEED_ORDER = {
    "stations": ("station_id", "install_date"),
    "bikes": ("bike_id", "last_service_date"),
    "users": ("user_id", "registration_date"),
    "rentals": ("rental_id", None),
}
TYPERS = {"stations": type_stations, "bikes": type_bikes, "users": type_users,
          "rentals": type_rentals}


def latest_records(feed: str, typed: DataFrame) -> DataFrame:
    """The newest typed record per key of a feed.

    The order is total up to exact copies, so the newest record of a union is the newest
    of the newest records of its parts: state kept this way can absorb each load's
    records without reading earlier loads again.
    """
    key, date_col = FEED_ORDER[feed]
    return keep_latest(typed, key, lineage_order(None if date_col is None else F.col(date_col)))


def require_parents(rentals: DataFrame, users: DataFrame, bikes: DataFrame,
                    stations: DataFrame) -> DataFrame:
    """Keep rentals whose rider, bike and start station have a VALID validated row.

    Parent keys are unique after validation, so these are semi joins: the rental rows
    are never widened or multiplied. Adaptive execution picks broadcast or shuffle per
    side from the measured size of each parent key set.
    """
    u = valid_only(users).select(F.col("user_id").alias("__k"))
    b = valid_only(bikes).select(F.col("bike_id").alias("__k"))
    s = valid_only(stations).select(F.col("station_id").alias("__k"))
    out = rentals.join(u, rentals["user_id"] == u["__k"], "left_semi")
    out = out.join(b, out["bike_id"] == b["__k"], "left_semi")
    out = out.join(s, out["start_station_id"] == s["__k"], "left_semi")
    return out


def label_rentals(kept: DataFrame, as_of=DEFAULT_AS_OF, keep_extras: bool = False, extras: tuple = ()) -> DataFrame:
    """Speed, trip flags and status on rentals that passed the parent check."""
    dur = F.col("duration_sec")
    speed = F.when(dur > 0, F.col("distance_km") / (dur / F.lit(3600.0)))
    out = kept.withColumn("speed_kmh", speed).withColumns({
        "ultra_short_trip_flag": parse.flag(dur < ULTRA_SHORT_BELOW_SEC),
        "unrealistic_speed_flag": parse.flag((dur > 0) & (F.col("speed_kmh") > UNREALISTIC_SPEED_ABOVE_KMH)),
    })
    out = apply_dq_rules(out, [
        ("END_BEFORE_START", F.col("end_time") < F.col("start_time")),
        ("NEGATIVE_DURATION", dur < 0),
        ("NEGATIVE_DISTANCE", F.col("distance_km") < 0),
    ], reason_col=None).withColumn("validated_at", instant_lit(as_of))
    cols = [*RENTAL_COLUMNS, *(RENTAL_EXTRAS if keep_extras else []), *extras]
    return out.select(cols)


def validate_rentals(raw: DataFrame, users: DataFrame, bikes: DataFrame, stations: DataFrame,
                     as_of=DEFAULT_AS_OF, keep_extras: bool = False) -> DataFrame:
    """Validated rentals. `users`, `bikes`, `stations` are the validated parent tables."""
    kept = require_parents(dedup_rentals(raw), users, bikes, stations)
    return label_rentals(kept, as_of, keep_extras)


class Validated(NamedTuple):
    stations: DataFrame
    bikes: DataFrame
    users: DataFrame
    rentals: DataFrame


def validate_all(raw_stations: DataFrame, raw_bikes: DataFrame, raw_users: DataFrame,
                 raw_rentals: DataFrame, as_of=DEFAULT_AS_OF,
                 keep_extras: bool = False) -> Validated:
    """Validate parents first, then rentals against them."""
    stations = validate_stations(raw_stations, as_of)
    bikes = validate_bikes(raw_bikes, as_of)
    users = validate_users(raw_users, as_of)
    rentals = validate_rentals(raw_rentals, users, bikes, stations, as_of, keep_extras)
    return Validated(stations, bikes, users, rentals)
