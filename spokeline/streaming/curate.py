"""Incremental curation of the rentals fact, load by load.

The raw rentals table is read as a stream. Each micro-batch makes the job catch up with all
loads that are due, in one pass over their raw records and the state before them:

1. the newest typed record per key after each load, for every feed; this equals deduplicating
   the whole history up to that load, because the newest record of a union is the newest of
   the parts' newest records;
2. at which loads each rental has valid parents (the snapshot V_t of every load t);
3. the change feed: rentals that are new in V_t or differ from V_t of the load before;
4. the fact after each load: its changes are merged in order (known rentals take only price
   and duration) and the anomaly flags applied to the stored values;
5. one commit for the run, with an audit row per load (rows merged, quality failures, runtime).

A rental has a row only for the loads that changed it, so neither the time nor what is written
grows with the number of loads times the size of the fact. Progress lives in two places: the
stream checkpoint (which raw files were read) and the commit log (which loads were merged,
from how many raw rows, and on top of which version). Rows of any feed that arrive for a load
already merged, late or in a second file, make the stream merge that load and all later ones
again. A crash before a commit redoes the run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.anomaly import apply_anomaly_rules
from spokeline.plans.curated import CHANGE_UPDATE, FACT_COLUMNS, RENTAL_CHANGE_IGNORE
from spokeline.plans.layers import raw_tables
from spokeline.schemas import raw_schema
from spokeline.session import stable_work_dir
from spokeline.sources.raw import RawTables
from spokeline.streaming.loads import LoadByLoad, Loads, LoadStore, newest_records, with_missing_parents

# Layout of the stream's state; bump it when a change makes existing state unreadable,
# so the default work folder starts fresh instead of resuming incompatible state.
STATE_FORMAT = "curate-stream-v6"
AUDIT_COLUMNS = ["batch_load_time", "rows_merged", "dq_failures", "runtime_ms"]


# A validated rental without the time of validation, which is that of the load it is read for.
VALID_COLUMNS = [c for c in v.RENTAL_COLUMNS if c != "validated_at"]


class CurationStore(LoadStore):
    """The curation's tables. What is known of a rental is one table, `rentals`: its newest
    record (`record`), whether that has valid parents (`valid`) and its row of the fact (`fact`)."""

    def read_version(self, table: str, version: int) -> DataFrame:
        if table == "rentals_final":
            return super().read_version("rentals", version).filter("fact IS NOT NULL").select("fact.*")
        if table == "rentals_valid":
            commits = self.history("commits", version).filter(F.col("version") == version)
            return (super().read_version("rentals", version).filter("valid").select("record.*")
                    .crossJoin(F.broadcast(commits.select(F.col("batch_load_time").alias("validated_at")))))
        return super().read_version(table, version)


def merge_loads(rentals: DataFrame, loads: Loads) -> DataFrame:
    """The change feed of every load and the fact after it, from the rentals as of each load.

    rentals: `rental_id`, `record`, `valid`, `since` and, on rows from before these loads, their `fact`.
    Adds `until`, `merged` (the row is in its load's change feed), `known` (the fact had the
    rental before) and `old_price`, and brings `fact` up to date.
    """
    own = Window.partitionBy("rental_id").orderBy("since")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    compared = F.struct(*[f"record.{c}" for c in VALID_COLUMNS if c not in RENTAL_CHANGE_IGNORE])
    changed = ~compared.eqNullSafe(F.lag(F.when(F.col("valid"), compared)).over(own))
    rows = rentals.withColumns({
        "until": F.lead("since").over(own),
        "merged": F.col("valid") & F.col("rental_id").isNotNull() & (F.col("since") > loads.base) & changed})
    own_values = {"ingestion_ts": loads.time_of(F.col("since")), "is_flagged": F.lit(False)}
    inserted = F.struct(*[own_values.get(c, F.col(f"record.{c}")).alias(c) for c in FACT_COLUMNS])
    rows = rows.withColumns({
        "first": F.first(F.coalesce("fact", F.when(F.col("merged"), inserted)), ignorenulls=True).over(so_far),
        "update": F.last(F.when(F.col("merged"), F.struct(*[f"record.{c}" for c in CHANGE_UPDATE])), ignorenulls=True).over(so_far)})
    value = lambda c: F.when(F.col("update").isNotNull(), F.col(f"update.{c}")).otherwise(F.col(f"first.{c}")) if c in CHANGE_UPDATE else F.col(f"first.{c}")
    # The key stays one column throughout, so that the rows are shuffled once.
    facts = apply_anomaly_rules(rows.select("record", "valid", "since", "until", "merged", F.col("first").isNotNull().alias("held"),
                                            "rental_id", *[value(c).alias(c) for c in FACT_COLUMNS if c != "rental_id"]))
    facts = facts.withColumns({"is_flagged": F.max("is_flagged").over(so_far), "known": F.coalesce(F.lag("held").over(own), F.lit(False)),
                               "old_price": F.lag("price").over(own)})
    return facts.select("record", "valid", "since", "until", "merged", "known", "old_price",
                        F.when(F.col("held"), F.struct(*FACT_COLUMNS)).alias("fact"))


class RentalCuration(LoadByLoad):
    """The incremental curation of all loads that are due."""

    load_feeds = ["rentals"]
    figures = {"rows_merged": "long", "dq_failures": "long", "runtime_ms": "long"}

    def process_loads(self, loads: Loads) -> dict[int, dict]:
        started = time.monotonic()
        turns = self.parent_turns(loads)
        typed = self.typed("rentals", loads).drop(*v.RENTAL_EXTRAS)
        if loads.before:
            kept = self.store.read_version("rentals", loads.before["version"]).select("record.*", "fact", F.lit(loads.base).alias("since"))
            typed = typed.unionByName(kept, allowMissingColumns=True)
        else:
            typed = typed.withColumn("fact", F.lit(None).cast(self._fact_type()))
        # Rentals without an id never enter the fact. The few that are the newest at some load go by that load.
        named = F.col("rental_id").isNotNull()
        nameless = newest_records("rentals", typed.filter(~named))
        rows = self.curated(newest_records("rentals", typed.filter(named)), typed.filter(named), "rental_id", turns, loads).unionByName(
            self.curated(nameless, nameless, "since", turns, loads))
        written = self.store.write_version("rentals", rows, loads.last, replace=True)
        counts = {r["since"]: r for r in written.filter("merged").groupBy("since").agg(
            F.count(F.lit(1)).alias("rows_merged"), F.count_if(F.col("record.dq_status") == "INVALID").alias("dq_failures")).collect()}
        runtime = int((time.monotonic() - started) * 1000)
        return {n: {"rows_merged": counts[n]["rows_merged"] if n in counts else 0, "dq_failures": counts[n]["dq_failures"] if n in counts else 0,
                    "runtime_ms": runtime} for n in range(loads.base + 1, loads.last + 1)}

    def curated(self, newest: DataFrame, records: DataFrame, key: str, turns: dict[str, DataFrame], loads: Loads) -> DataFrame:
        """The newest records, checked against their parents and merged into the fact."""
        checked = with_missing_parents(newest.drop("_metadata_filename", "_metadata_file_row_number"), records, turns, key)
        labelled = v.label_rentals(checked, loads.times[-1], extras=("since", "missing", "fact"))
        rentals = labelled.select("rental_id", F.struct(*VALID_COLUMNS).alias("record"), (F.size("missing") == 0).alias("valid"), "since",
                                  F.when(F.col("since") == loads.base, F.col("fact")).alias("fact"))
        return merge_loads(rentals, loads)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Rentals have arrived: take every load that isn't complete."""
        self.catch_up()

    def fact(self) -> DataFrame:
        n = self.last_version()
        if n == 0:
            return self.spark.createDataFrame([], self._fact_schema())
        return self.store.read_version("rentals_final", n)

    def audit(self) -> DataFrame:
        rows = [tuple(c[k] for k in AUDIT_COLUMNS) for c in self.chain()]
        return self.spark.createDataFrame(
            rows, "batch_load_time timestamp, rows_merged bigint, dq_failures bigint, runtime_ms bigint")

    def _fact_type(self) -> str:
        return f"struct<{self._fact_schema().replace(' ', ':').replace(',:', ',')}>"

    def _fact_schema(self) -> str:
        return ("rental_id string, user_id string, bike_id string, start_station_id string, "
                "end_station_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
                "duration_sec bigint, distance_km double, price double, channel string, "
                "speed_kmh double, ultra_short_trip_flag int, unrealistic_speed_flag int, "
                "dq_status string, ingestion_ts timestamp, is_flagged boolean")


def start_curation_stream(raw: RawTables, work_root: str, available_now: bool = True,
                          every: str = "5 minutes"):
    """Start the streaming query; returns (query, curation)."""
    spark = raw.spark
    store = CurationStore(spark, work_root)
    curation = RentalCuration(raw, store)
    source = raw.stream("raw_rentals", raw_schema("rentals")).select("_load_timestamp")
    writer = source.writeStream.foreachBatch(curation.on_batch).option(
        "checkpointLocation", f"{work_root}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start(), curation


def run_curation(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> RentalCuration:
    """Run the curation stream over everything available now and wait for it.

    By default the stream's checkpoint and state live in a folder fixed for the table
    folder, so a later run merges only loads that arrived since.
    """
    work_root = work_root or stable_work_dir(spark, STATE_FORMAT, tables_dir)
    query, curation = start_curation_stream(raw_tables(spark, tables_dir), work_root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    curation.catch_up()  # late rows of riders, bikes and stations start no micro-batch
    return curation


def curate_rentals_stream(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """The curated rentals fact after the stream has merged every raw load in order."""
    return run_curation(spark, tables_dir, work_root).fact()


def stream_batch_audit(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """One audit row per merged load: rows merged, quality failures, runtime."""
    return run_curation(spark, tables_dir, work_root).audit()
