"""Column layouts of the four raw feeds and the lineage columns every raw table carries."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns in file order, as declared for the raw tables.
STATION_FIELDS = [
    "station_id", "station_name", "latitude", "longitude", "capacity",
    "neighborhood", "city_zone", "install_date", "status",
]
BIKE_FIELDS = [
    "bike_id", "bike_type", "status", "purchase_date", "last_service_date",
    "odometer_km", "battery_level", "firmware_version",
]
USER_FIELDS = [
    "user_id", "customer_name", "dob", "gender", "email", "phone", "address", "city",
    "state", "region", "kyc_status", "registration_date", "is_student", "corporate_id",
]
RENTAL_FIELDS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id",
    "start_time", "end_time", "duration_sec", "distance_km", "price", "plan_type",
    "channel", "device_info", "start_gps", "end_gps", "is_flagged",
]

LINEAGE_FIELDS = ["_metadata_filename", "_metadata_file_row_number", "_load_timestamp"]

FEED_FIELDS = {
    "stations": STATION_FIELDS,
    "bikes": BIKE_FIELDS,
    "users": USER_FIELDS,
    "rentals": RENTAL_FIELDS,
}

FEED_TABLES = {
    "stations": "raw_stations",
    "bikes": "raw_bikes",
    "users": "raw_users",
    "rentals": "raw_rentals",
}

FEED_KEYS = {
    "stations": "station_id",
    "bikes": "bike_id",
    "users": "user_id",
    "rentals": "rental_id",
}


def raw_schema(feed: str) -> T.StructType:
    """All feed fields as nullable strings, then the three lineage columns."""
    fields = [T.StructField(name, T.StringType(), True) for name in FEED_FIELDS[feed]]
    fields += [
        T.StructField("_metadata_filename", T.StringType(), True),
        T.StructField("_metadata_file_row_number", T.LongType(), True),
        T.StructField("_load_timestamp", T.TimestampType(), True),
    ]
    return T.StructType(fields)


LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
])
