"""Nightly end-to-end refresh.

Load landed files into the raw tables, rebuild the validated tables, append their change
feeds and the quality exceptions, merge the curated fact and flag anomalies, upsert the
dimensions, rebuild the rider history, publish the KPI views and append audit rows. Every
table is written once as a new snapshot in the store, and later steps read those snapshots
rather than recomputing them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.audit import audit_count
from spokeline.operators.changes import table_changes
from spokeline.operators.dimensions import (bike_dimension_rows, station_dimension_rows,
                                            upsert_dimension)
from spokeline.plans import kpi
from spokeline.plans.curated import RENTAL_CHANGE_IGNORE, upsert_rentals
from spokeline.plans.history import user_history
from spokeline.plans.ingest import backfill, raw_with_appends
from spokeline.plans.layers import AS_OF, raw_tables
from spokeline.plans.reports import quality_exceptions
from spokeline.session import new_work_dir
from spokeline.sources.store import TableStore


RUNS = "refresh_runs"  # one snapshot per finished run, written last


def refresh(spark: SparkSession, tables_dir: str, store: TableStore, as_of=AS_OF) -> DataFrame:
    """Run every layer once for `as_of`; returns the audit log.

    A run takes the number after the last finished one and replaces whatever an unfinished
    run left under it. Landed files are loaded under a name of the run's own, so that rows
    loaded before a failure stay and files that landed since are loaded too.
    """
    done = max([0, *store.versions(RUNS)])
    version, batch = done + 1, f"refresh-{done + 1:010d}"
    backfill(raw_tables(spark, tables_dir), store, f"{batch}-{uuid.uuid4().hex[:12]}", json_files=True)
    raw = raw_with_appends(raw_tables(spark, tables_dir), store)

    def write(table: str, df: DataFrame) -> DataFrame:
        return store.write_version(table, df, version, replace=True)

    def latest(table: str) -> DataFrame | None:
        return store.read_version(table, done) if done else None

    stations = write("stations_valid", v.validate_stations(raw.stations(), as_of))
    bikes = write("bikes_valid", v.validate_bikes(raw.bikes(), as_of))
    users = write("users_valid", v.validate_users(raw.users(), as_of))
    rentals = write("rentals_valid", v.validate_rentals(raw.rentals(), users, bikes, stations, as_of))

    # Change feeds for downstream readers: each validated table against its previous
    # snapshot (everything is an insert on the first run).
    for name, key, ignore in [("stations_valid", "station_id", ["validated_at"]),
                              ("bikes_valid", "bike_id", ["validated_at"]),
                              ("users_valid", "user_id", ["validated_at"]),
                              ("rentals_valid", "rental_id", RENTAL_CHANGE_IGNORE)]:
        new = store.read_version(name, version)
        old = latest(name) if done else new.limit(0)
        store.append(f"{name}_changes", table_changes(old, new, key, ignore), batch, replace=True)
    store.append("dq_exceptions", quality_exceptions(
        raw.rentals(), v.Validated(stations, bikes, users, rentals)), batch, replace=True)

    fact = write("rentals_final", upsert_rentals(latest("rentals_final"), rentals, as_of))
    write("dim_bikes", upsert_dimension(
        latest("dim_bikes"), bike_dimension_rows(bikes), "bike_id"))
    write("dim_stations", upsert_dimension(
        latest("dim_stations"), station_dimension_rows(stations), "station_id"))
    write("dim_users", user_history(raw.users()))

    views = {
        "KPI_ANOMALOUS_RENTAL_SCORE": kpi.anomaly_score(rentals),
        "KPI_AVG_REVENUE": kpi.avg_revenue(rentals),
        "KPI_ACTIVE_RIDER_ENGAGEMENT": kpi.rider_engagement(fact, users, as_of),
        "KPI_FLEET_HEALTH": kpi.fleet_health(bikes, as_of),
        "KPI_AVG_REVENUE_BY_CHANNEL": kpi.revenue_by_channel(fact),
    }
    for name, df in views.items():
        write(name.lower(), df).createOrReplaceTempView(name)

    audit = None
    for name, df in [("STATIONS_VALID", stations), ("BIKES_VALID", bikes), ("USERS_VALID", users),
                     ("RENTALS_VALID", rentals), ("RENTALS_FINAL", fact)]:
        row = audit_count(df, name, as_of)
        audit = row if audit is None else audit.unionByName(row)
    store.append("audit_log", audit, batch, replace=True)
    write(RUNS, audit.agg(F.max("load_time").alias("finished_for")))
    return store.read_appended("audit_log").orderBy(F.col("load_time"), F.col("table_name"))


def full_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 store_root: str | None = None) -> DataFrame:
    """The nightly run over the tables in `tables_dir`; returns the audit log."""
    store = TableStore(spark, store_root or new_work_dir(spark, "refresh"))
    return refresh(spark, tables_dir, store, as_of)
