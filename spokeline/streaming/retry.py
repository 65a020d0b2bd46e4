"""Rentals that wait for their rider, bike or start station.

A rental whose parents are missing or invalid can't enter the curated fact. It is kept as it
came, and looked at again with every later load of any feed, until all three are valid. So each
run costs the rows of its loads, the rentals still waiting and a look at the keys of the fact,
never a rebuild. One table holds what became of the rentals that a run decided on or left waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.anomaly import apply_anomaly_rules
from spokeline.plans.curated import FACT_COLUMNS
from spokeline.plans.layers import raw_tables
from spokeline.session import stable_work_dir
from spokeline.streaming.loads import LoadByLoad, Loads, LoadStore, newest_records, with_missing_parents


class WaitingRentals(LoadByLoad):
    """Rentals by what became of them, load by load.

    The table `decided` holds rentals from the load on at which they entered the fact (`entered`),
    and before that, while they wait. Each has the load it first came with and the parents it
    lacked then.
    """

    def entered(self, chain: list[dict]) -> DataFrame:
        """All rentals that have entered the fact."""
        versions = [c["version"] for c in chain]
        runs = {min(n for n in self.committed_runs() if n >= version) for version in versions}
        parts = self.spark.read.parquet(*[self.store.version_path("decided", n) for n in sorted(runs)])
        return parts.filter(F.col("entered") & F.col("since").isin(versions))

    def process_loads(self, loads: Loads) -> dict[int, dict]:
        turns = self.parent_turns(loads)
        rows = self.typed("rentals", loads).filter(F.col("rental_id").isNotNull()).withColumns(
            {"first_load": F.lit(None).cast("timestamp"), "missing_parents": F.lit(None).cast("array<string>")})
        if loads.before:
            chain = [c for c in self.chain() if c["version"] <= loads.before["version"]]
            rows = rows.join(self.entered(chain).select("rental_id"), "rental_id", "left_anti")
            waiting = self.store.read_version("decided", loads.before["version"]).filter("NOT entered").withColumn("since", F.lit(loads.base))
            rows = rows.unionByName(waiting.select(rows.columns))
        # A waiting rental may have come again with other parents: its newest record counts.
        checked = with_missing_parents(newest_records("rentals", rows), rows, turns)
        own = Window.partitionBy("rental_id").orderBy("since")
        so_far = own.rowsBetween(Window.unboundedPreceding, 0)
        at = loads.time_of(F.col("since"))
        decided = checked.withColumns({
            "first_load": F.first(F.coalesce("first_load", at)).over(so_far),
            "missing_parents": F.first(F.coalesce("missing_parents", "missing")).over(so_far),
            "entered": F.size("missing") == 0, "decided_at": at,
            "done": F.coalesce(F.max(F.size("missing") == 0).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))})
        decided = decided.filter("NOT done").drop("done", "missing").withColumn("until", F.lead("since").over(own))
        self.store.write_version("decided", decided, loads.last, replace=True)
        return {n: {} for n in range(loads.base + 1, loads.last + 1)}

    def report(self) -> DataFrame:
        """One row per rental that ever waited; recovered_at is null while it does."""
        chain = self.chain()
        columns = ["rental_id", "first_load", "missing_parents"]
        if not chain:
            return self.spark.createDataFrame([], "rental_id string, first_load timestamp, missing_parents array<string>, recovered_at timestamp")
        recovered = self.entered(chain).filter(F.size("missing_parents") > 0).select(*columns, F.col("decided_at").alias("recovered_at"))
        waiting = self.store.read_version("decided", chain[-1]["version"]).filter("NOT entered")
        return recovered.unionByName(waiting.select(*columns, F.lit(None).cast("timestamp").alias("recovered_at")))

    def fact(self) -> DataFrame:
        """The curated fact of all rentals as they entered it, recovered ones included."""
        rows = v.label_rentals(self.entered(self.chain()), extras=("decided_at",))
        return apply_anomaly_rules(rows.withColumn("ingestion_ts", F.col("decided_at")).withColumn("is_flagged", F.lit(False)).select(*FACT_COLUMNS))


def wait_for_parents(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> WaitingRentals:
    """Take all loads that arrived since the last run over the same tables."""
    job = WaitingRentals(raw_tables(spark, tables_dir), LoadStore(spark, work_root or stable_work_dir(spark, "waiting-rentals-v2", tables_dir)))
    job.catch_up()
    return job


def rentals_late_parent_retry(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """Rentals that lacked a valid parent when they came, and the load that recovered them."""
    return wait_for_parents(spark, tables_dir, work_root).report()
