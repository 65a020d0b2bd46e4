"""What the incrementally kept fact said at each load, and where it has gone stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.ratio import money
from spokeline.functions.timeutil import instant_lit
from spokeline.plans.curated import FULL_UPDATE, fact_source, upsert_rentals
from spokeline.plans.layers import AS_OF, validated
from spokeline.session import new_work_dir
from spokeline.sources.store import TableStore
from spokeline.streaming.curate import run_curation

# Columns of a known rental that no merge touches.
UNTOUCHED = ["user_id", "bike_id", "start_station_id", "end_station_id", "start_time", "end_time", "channel"]
OVERWRITTEN = [c for c in FULL_UPDATE if c != "ingestion_ts"]


def revenue_changes(rentals: DataFrame) -> DataFrame:
    """What the change feed of each load, `since`, does to each ride month of the fact before it.

    A known rental keeps its start and status and changes its price only, as in the merge.
    """
    rows = rentals.filter("merged").select("since", "known", "old_price", "fact.start_time", "fact.dq_status", "fact.price")
    repriced = F.col("known") & ~F.col("price").eqNullSafe(F.col("old_price"))
    total = lambda c: F.coalesce(F.sum(money(F.col(c))), F.lit(0))
    return (rows.filter((F.col("dq_status") == "VALID") & F.col("start_time").isNotNull())
            .groupBy("since", F.trunc("start_time", "month").alias("month"))
            .agg(F.count_if(~F.col("known")).alias("new_rentals"), F.count_if(repriced).alias("repriced_rentals"),
                 (total("price") - total("old_price")).cast("decimal(38,6)").alias("revenue"),
                 (F.count(money(F.col("price"))) - F.count(money(F.col("old_price")))).alias("priced")))


def revenue_restatements(spark: SparkSession, tables_dir: str, work_root: str | None = None) -> DataFrame:
    """After each load, the revenue then known for every ride month.

    Only a load's changes are looked at; the months' totals add up from these. What the loads of
    a run changed is kept next to the fact, so that a later run adds new loads only.
    """
    curation = run_curation(spark, tables_dir, work_root)
    store, chain = curation.store, curation.chain()
    if not chain:
        return spark.createDataFrame([], "load_time timestamp, month date, rentals bigint, revenue double, new_rentals bigint, repriced_rentals bigint")
    runs = curation.committed_runs()
    for run in set(runs) - set(store.versions("revenue_changes")):
        store.write_version("revenue_changes", revenue_changes(store.history("rentals", run)).coalesce(1), run)
    loads = spark.createDataFrame([(c["version"], c["batch_load_time"]) for c in chain], "since int, changed_at timestamp")
    history = spark.read.parquet(*[store.version_path("revenue_changes", n) for n in runs]).join(F.broadcast(loads), "since")
    return revenue_by_load(history, F.array(*[instant_lit(c["batch_load_time"]) for c in chain]))


def revenue_by_load(history: DataFrame, loads: Column) -> DataFrame:
    """Totals per load and month from the changes of each load; a change counts from its load on."""
    at_load = lambda c: F.sum(F.when(F.col("changed_at") == F.col("load_time"), F.col(c)).otherwise(0)).cast("bigint").alias(c)
    later = F.filter(loads, lambda t: t >= F.col("changed_at"))
    return (history.withColumn("load_time", F.explode(later)).groupBy("load_time", "month")
            .agg(F.sum("new_rentals").alias("rentals"), F.when(F.sum("priced") > 0, F.round(F.sum("revenue"), 2)).cast("double").alias("revenue"),
                 at_load("new_rentals"), at_load("repriced_rentals")))


def fact_differences(fact: DataFrame, source: DataFrame) -> DataFrame:
    """Rentals in which the fact and the validated rentals differ, and how: rental_id, finding,
    repaired and unrepaired columns, was_flagged. Empty values equal each other."""
    columns = OVERWRITTEN + UNTOUCHED
    s = source.select("rental_id", *[F.col(c).alias(f"_{c}") for c in columns], F.lit(True).alias("_source"))
    both = fact.select("rental_id", *columns, "is_flagged", F.lit(True).alias("_fact")).join(s, "rental_id", "full_outer")
    differ = lambda names: F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), c) for c in names]))
    finding = F.when(F.col("_fact").isNull(), "MISSING").when(F.col("_source").isNull(), "GONE").otherwise("STALE")
    found = both.select("rental_id", finding.alias("finding"), differ(OVERWRITTEN).alias("repaired"), differ(UNTOUCHED).alias("unrepaired"),
                        F.coalesce("is_flagged", F.lit(False)).alias("was_flagged"))
    stale, none = F.col("finding") == "STALE", F.array().cast("array<string>")
    return found.filter(~stale | (F.size("repaired") + F.size("unrepaired") > 0)).withColumns(
        {c: F.when(stale, F.col(c)).otherwise(none) for c in ("repaired", "unrepaired")})


def reconcile_fact(fact: DataFrame, rentals_valid: DataFrame, store: TableStore, version: int = 1, as_of=AS_OF) -> DataFrame:
    """Merge all validated rentals into the fact and report what differed before.

    The merged fact, with its anomaly flags, is one snapshot (`rentals_final`) of the store.
    """
    source = store.write_version("rentals_valid", fact_source(rentals_valid, as_of), version)
    merged = store.write_version("rentals_final", upsert_rentals(fact, source, as_of), version)
    return fact_differences(fact, source).join(merged.select("rental_id", "is_flagged"), "rental_id").select(
        "rental_id", "finding", "repaired", "unrepaired", (F.col("is_flagged") & ~F.col("was_flagged")).alias("newly_flagged"))


def rentals_fact_reconcile(spark: SparkSession, tables_dir: str, work_root: str | None = None, as_of=AS_OF) -> DataFrame:
    """What the price-and-duration merges of the incrementally kept fact had left stale."""
    fact = run_curation(spark, tables_dir, work_root).fact()
    store = TableStore(spark, new_work_dir(spark, "fact-reconcile"))
    return reconcile_fact(fact, validated(spark, tables_dir, as_of).rentals, store, as_of=as_of)
