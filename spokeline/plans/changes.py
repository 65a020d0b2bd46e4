"""Change feeds of the validated tables between two snapshots, and late-parent recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.changes import table_changes
from spokeline.plans.curated import RENTAL_CHANGE_IGNORE
from spokeline.plans.layers import AS_OF, CUT, raw_tables, validated


def _feed(spark, tables_dir, cut, as_of, table: str, key: str, ignore) -> DataFrame:
    raw = raw_tables(spark, tables_dir)
    old = getattr(validated(spark, tables_dir, as_of, before=cut, raw=raw), table)
    new = getattr(validated(spark, tables_dir, as_of, raw=raw), table)
    return table_changes(old, new, key, ignore=ignore)


def stations_change_feed(spark: SparkSession, tables_dir: str, cut=CUT, as_of=AS_OF) -> DataFrame:
    """Inserted, updated and deleted validated stations between the snapshots at `cut` and now."""
    return _feed(spark, tables_dir, cut, as_of, "stations", "station_id", ["validated_at"])


def bikes_change_feed(spark: SparkSession, tables_dir: str, cut=CUT, as_of=AS_OF) -> DataFrame:
    """Inserted, updated and deleted validated bikes between the snapshots at `cut` and now."""
    return _feed(spark, tables_dir, cut, as_of, "bikes", "bike_id", ["validated_at"])


def users_change_feed(spark: SparkSession, tables_dir: str, cut=CUT, as_of=AS_OF) -> DataFrame:
    """Inserted, updated and deleted validated riders between the snapshots at `cut` and now."""
    return _feed(spark, tables_dir, cut, as_of, "users", "user_id", ["validated_at"])


def rentals_change_feed(spark: SparkSession, tables_dir: str, cut=CUT, as_of=AS_OF) -> DataFrame:
    """Inserted, updated and deleted validated rentals between the snapshots at `cut` and now."""
    return _feed(spark, tables_dir, cut, as_of, "rentals", "rental_id", RENTAL_CHANGE_IGNORE)


def recovered_orphans(old_deduped: DataFrame, old_valid: DataFrame, new_valid: DataFrame) -> DataFrame:
    """Rentals the old parent check dropped that the new snapshot keeps."""
    dropped = (old_deduped.filter(F.col("rental_id").isNotNull()).select("rental_id")
               .join(old_valid.select("rental_id"), "rental_id", "left_anti"))
    return (new_valid.join(dropped, "rental_id", "left_semi")
            .select("rental_id", "user_id", "bike_id", "start_station_id"))


def orphan_rentals_recovered(spark: SparkSession, tables_dir: str, cut=CUT, as_of=AS_OF) -> DataFrame:
    """Rentals dropped for a missing or invalid parent before `cut` that pass once it arrives."""
    raw = raw_tables(spark, tables_dir)
    old = validated(spark, tables_dir, as_of, before=cut, raw=raw)
    new = validated(spark, tables_dir, as_of, raw=raw)
    return recovered_orphans(v.dedup_rentals(raw.rentals(before=cut)), old.rentals, new.rentals)
