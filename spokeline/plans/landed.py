"""From landed files to the curated fact, at the cost of what the files touch.

Files of all feeds are appended to the raw tables and their malformed lines quarantined. Only
rentals that a landed record is about, directly or as their rider, bike or start station, can
change; these alone are validated before and after, and their differences merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.plans.curated import FACT_COLUMNS, apply_rental_changes, rental_changes, rentals_final
from spokeline.plans.ingest import FEEDS, backfill, raw_with_appends
from spokeline.plans.layers import AS_OF, raw_tables
from spokeline.session import new_work_dir
from spokeline.sources.landing import feed_table
from spokeline.sources.raw import RawTables
from spokeline.sources.store import TableStore

LINKS = {"rentals": ("rental_id", "rental_id"), "users": ("user_id", "user_id"), "bikes": ("bike_id", "bike_id"), "stations": ("start_station_id", "station_id")}


def touched_rentals(raw_rentals: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Keys of all rentals with a record that names a landed rental, rider, bike or station."""
    rows = raw_rentals.select(*[column for column, _ in LINKS.values()])
    for feed, (column, key) in LINKS.items():
        keys = landed[feed].select(F.col(key).alias(f"_{feed}")).distinct()
        rows = rows.join(keys, rows[column] == keys[f"_{feed}"], "left")
    return rows.filter(F.coalesce(*[F.col(f"_{feed}") for feed in LINKS]).isNotNull() & F.col("rental_id").isNotNull()).select("rental_id").distinct()


def validated_part(raw: RawTables, keys: DataFrame, as_of) -> DataFrame:
    """Validated rentals of some keys."""
    parents = v.validate_users(raw.users(), as_of), v.validate_bikes(raw.bikes(), as_of), v.validate_stations(raw.stations(), as_of)
    return v.validate_rentals(raw.rentals().join(keys, "rental_id", "left_semi"), *parents, as_of)


def merge_landed_files(raw: RawTables, store: TableStore, fact: DataFrame, as_of=AS_OF) -> DataFrame:
    """Load files that landed since the last run and merge what they change; returns the fact.

    fact: the curated fact before the first run; later runs go on from the last one's. A run that
    failed is repeated under its own name, and without new files the fact stays as it is.
    """
    done = max(store.versions("rentals_final"), default=0)
    if not done:
        done = 1
        store.write_version("rentals_final", fact.select(*FACT_COLUMNS), done)
    batch = f"landed-{done + 1:010d}"
    backfill(raw, store, batch, json_files=True)
    before, after = raw_with_appends(raw, store, exclude=batch), raw_with_appends(raw, store)
    landed = {feed: raw.spark.read.parquet(f"{store.table_dir(feed_table(feed))}/batch={batch}") for feed in FEEDS}
    keys = store.write_version("touched_rentals", touched_rentals(after.rentals(), landed), done + 1, replace=True)
    changes = rental_changes(validated_part(before, keys, as_of), validated_part(after, keys, as_of))
    merged = apply_rental_changes(store.read_version("rentals_final", done), changes, as_of)
    return store.write_version("rentals_final", merged.select(*FACT_COLUMNS), done + 1, replace=True)


def landed_files_to_fact(spark: SparkSession, tables_dir: str, as_of=AS_OF, store_root: str | None = None) -> DataFrame:
    """The curated fact after every newly landed CSV and JSON file went through all layers."""
    store = TableStore(spark, store_root or new_work_dir(spark, "landed-files"))
    return merge_landed_files(raw_tables(spark, tables_dir), store, rentals_final(spark, tables_dir, as_of), as_of)
